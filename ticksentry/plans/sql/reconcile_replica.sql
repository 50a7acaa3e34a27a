-- uses: delivered_rows
WITH ranges AS (
    SELECT session_date, feed_id, min(row_no) AS low, max(row_no) AS high
    FROM delivered_rows SEMI JOIN raw_ticks USING (session_date, feed_id)
    GROUP BY ALL
), compared AS (
    SELECT session_date, feed_id, row_no,
           if(stored.row_no IS NULL, 'only_file', if(file.row_no IS NULL, 'only_table', 'differs')) AS status,
           concat_ws(',',
               if(file.hdr_1 IS DISTINCT FROM stored.hdr_1, 'hdr_1', NULL),
               if(file.hdr_2 IS DISTINCT FROM stored.hdr_2, 'hdr_2', NULL),
               if(file.hdr_3 IS DISTINCT FROM stored.hdr_3, 'hdr_3', NULL),
               if(file.seq_no IS DISTINCT FROM stored.seq_no, 'seq_no', NULL),
               if(file.msg_type IS DISTINCT FROM stored.msg_type, 'msg_type', NULL),
               if(file.ts_ns IS DISTINCT FROM stored.ts_ns, 'ts_ns', NULL),
               if(file.ref_a IS DISTINCT FROM stored.ref_a, 'ref_a', NULL),
               if(file.ref_b IS DISTINCT FROM stored.ref_b, 'ref_b', NULL),
               if(file.ref_c IS DISTINCT FROM stored.ref_c, 'ref_c', NULL),
               if(file.price IS DISTINCT FROM stored.price, 'price', NULL),
               if(file.qty IS DISTINCT FROM stored.qty, 'qty', NULL)) AS changed
    FROM delivered_rows AS file
    FULL JOIN (SELECT DISTINCT * FROM raw_ticks) AS stored USING (session_date, feed_id, row_no)
)
SELECT session_date, feed_id, row_no, status, if(status = 'differs', changed, NULL) AS changed_fields
FROM compared JOIN ranges USING (session_date, feed_id)
WHERE row_no BETWEEN low AND high AND (status <> 'differs' OR changed <> '')
