"""DuckDB SQL reference queries for the spelling and fill-in-the-middle jobs, without tree structures or chunking."""

from string import ascii_lowercase, ascii_uppercase

SPELLING_VARIANTS = f"""
WITH RECURSIVE words AS (
    SELECT translate(run, '{ascii_uppercase}', '{ascii_lowercase}') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
    WHERE length(run) >= 6 GROUP BY word HAVING n >= 5),
shortened AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)),
deletions AS (SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)),
pairs AS (
    SELECT one.word, other.word AS near
    FROM shortened AS one JOIN shortened AS other USING (place, rest) WHERE one.word <> other.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions),
nearest AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS near, max(n) AS near_n
    FROM pairs JOIN words ON near = words.word GROUP BY pairs.word),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(near_n >= 5 * n, near, NULL) AS form,
           if(near_n >= 5 * n, near_n, NULL) AS form_n
    FROM words LEFT JOIN nearest USING (word)),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)"""

INFILLING_DIGESTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS draws
    FROM documents),
cut AS (
    SELECT *, coalesce(array_to_string(lines[:ends[1]], ''), '') AS prefix,
           coalesce(array_to_string(lines[ends[1] + 1:ends[2]], ''), '') AS middle,
           coalesce(array_to_string(lines[ends[2] + 1:], ''), '') AS suffix,
           CASE WHEN doc_id IS NULL OR whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM (SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS ends FROM drawn))
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut"""
