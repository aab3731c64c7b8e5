-- Every pair of documents with a shingle in common, and the closure of those that are similar.
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
                                  FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
  FROM worded WHERE len(words) > 0
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY one, other, a.size, b.size
  HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS target FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(target) AS component_id
FROM reached GROUP BY doc_id
