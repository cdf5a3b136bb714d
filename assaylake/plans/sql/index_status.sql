-- uses: index_build, stream_index_sync
WITH sizes AS (
    SELECT (SELECT count(*) FROM stream_index_sync) AS source_rows,
           (SELECT count(*) FROM index_build) AS index_rows,
           (SELECT count(*) FROM index_build JOIN stream_index_sync USING (zinc_id)) AS n_shared,
           (SELECT count(*) FROM (FROM index_build INTERSECT SELECT * EXCLUDE (commit_version) FROM stream_index_sync))
               AS n_current
)
SELECT source_rows, index_rows, source_rows - n_shared AS n_missing, index_rows - n_shared AS n_orphan,
       n_shared - n_current AS n_stale, n_current, source_rows = n_current AND index_rows = n_current AS ready
FROM sizes
