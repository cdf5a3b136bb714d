-- uses: stream_thread_state
SELECT * EXCLUDE (n_versions) FROM stream_thread_state
