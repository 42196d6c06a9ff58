SELECT run_id, min(written_at) AS session_start, max(written_at) AS session_end,
       count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT *, count_if(after_pause) OVER (PARTITION BY run_id ORDER BY written_at) AS session_no
      FROM (SELECT *, coalesce(written_at - lag(written_at) OVER (PARTITION BY run_id ORDER BY written_at)
                               > INTERVAL 30 MINUTES, true) AS after_pause
            FROM run_files))
GROUP BY run_id, session_no
