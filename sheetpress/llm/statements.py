"""DuckDB SQL reference implementations of two predefined jobs, over the ``documents`` table.

The queries are not built to scale and share no code with the jobs, so tests can use them to verify
the jobs' output independently.
"""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, CAST(unnest(range(len(lines))) AS INT) AS line_no
    FROM split),
windows AS (
    SELECT doc_id, line_no, list(trim(line, ' ' || chr(9) || chr(13))) OVER (
        PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS passage
    FROM lines),
later AS (
    SELECT doc_id, line_no FROM windows WHERE len(passage) = 3 AND passage != ['', '', '']
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, line_no) > 1),
covered AS (SELECT DISTINCT doc_id, line_no + unnest([0, 1, 2]) AS line_no FROM later),
spans AS (
    SELECT doc_id, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS n
    FROM (SELECT *, line_no - row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS island
          FROM covered)
    GROUP BY doc_id, island),
cuts AS (
    SELECT doc_id, CAST(sum(n) AS BIGINT) AS n,
        list(struct_pack(first_line, last_line) ORDER BY first_line) AS removed
    FROM spans GROUP BY doc_id),
remains AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, line_no) GROUP BY doc_id)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(len(lines), 0) AS n_lines, coalesce(n, 0) AS n_removed,
    coalesce(removed, []) AS removed
FROM split LEFT JOIN cuts USING (doc_id) LEFT JOIN remains USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i + 1], words[i + 2], words[i + 3], words[i + 4])
        FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON a = one.doc_id JOIN sizes other ON b = other.doc_id
    WHERE 100 * n >= 85 * (one.size + other.size - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
