WITH src AS (SELECT * FROM failure_summaries WHERE "Number" <= 2),
rows AS (SELECT *, concat_ws(' ', date_time, log_level, multi_thread_id, message, stack_trace_01, stack_trace_02) AS display_text, concat_ws(' ', replace(message, '.', ' '), replace(stack_trace_01, '.', ' '), replace(stack_trace_02, '.', ' ')) AS analysis_text FROM src),
docs AS (SELECT analysis_text, count(*) AS copies, md5(analysis_text) AS doc FROM rows GROUP BY analysis_text),
terms AS (SELECT doc, copies, unnest(CASE WHEN regexp_full_match(analysis_text, '[ \t\n\v\f\r]+') THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lower(analysis_text), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END) AS term FROM docs),
tf AS (SELECT doc, copies, term, count(*)::DOUBLE AS tf FROM terms GROUP BY doc, copies, term),
dfreq AS (SELECT term, sum(copies) AS df FROM tf GROUP BY term),
w AS (SELECT tf.doc, tf.term, tf.tf * ln(((SELECT sum(copies) FROM docs) + 1.0) / (dfreq.df + 1.0)) AS w FROM tf JOIN dfreq USING (term)),
centres AS (SELECT doc, CAST(row_number() OVER (ORDER BY doc) - 1 AS INTEGER) AS cluster FROM docs QUALIFY cluster < ((SELECT count(*) FILTER (WHERE "Number" >= 3) // 2 FROM (SELECT DISTINCT * FROM failure_summaries)))),
cw AS (SELECT c.cluster, w.term, w.w FROM centres c JOIN w USING (doc)),
pairs AS (SELECT d.doc, c.cluster FROM docs d CROSS JOIN (SELECT DISTINCT cluster FROM centres) c),
a AS (SELECT p.doc, p.cluster, sum((dw.w - coalesce(cw.w, 0)) ^ 2) AS s FROM pairs p JOIN w dw ON dw.doc = p.doc
      LEFT JOIN cw ON cw.cluster = p.cluster AND cw.term = dw.term GROUP BY p.doc, p.cluster),
b AS (SELECT p.doc, p.cluster, sum(cw.w ^ 2) AS s FROM pairs p JOIN cw ON cw.cluster = p.cluster
      LEFT JOIN w dw ON dw.doc = p.doc AND dw.term = cw.term WHERE dw.term IS NULL GROUP BY p.doc, p.cluster),
dist AS (SELECT p.doc, p.cluster, coalesce(a.s, 0) + coalesce(b.s, 0) AS raw
         FROM pairs p LEFT JOIN a USING (doc, cluster) LEFT JOIN b USING (doc, cluster)),
best AS (SELECT doc, cluster, raw, round(raw, 6) AS square_distance FROM dist
         QUALIFY row_number() OVER (PARTITION BY doc ORDER BY round(raw, 6), cluster) = 1),
scored AS (SELECT rows.*, best.cluster, best.raw, best.square_distance FROM rows JOIN best ON md5(rows.analysis_text) = best.doc),
reps AS (SELECT cluster, display_text FROM scored WHERE (SELECT count(*) FILTER (WHERE "Number" >= 3) // 2 FROM (SELECT DISTINCT * FROM failure_summaries)) > 1
         QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY square_distance, display_text) = 1),
freq AS (SELECT batch_id, concat_ws(' ', date_time, log_level, multi_thread_id, message, stack_trace_01, stack_trace_02) AS display_text FROM (SELECT DISTINCT * FROM failure_summaries) WHERE "Number" >= 3),
items AS (SELECT 0 AS s, batch_id AS o, display_text AS text, 'frequent' AS section FROM freq
          UNION ALL SELECT 1, cluster, display_text, 'representative' FROM reps)
SELECT row_number() OVER (ORDER BY s, o, text) AS item_no, section, text FROM items
