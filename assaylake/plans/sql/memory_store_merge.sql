-- uses: stream_memory_state
SELECT * EXCLUDE (live) FROM stream_memory_state WHERE live
