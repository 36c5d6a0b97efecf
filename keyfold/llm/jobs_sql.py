"""Simple, unoptimized DuckDB reference queries used in tests to verify the exactly specified parts of job outputs."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_windows_sql(width: int) -> str:
    return f"""
worded AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {width}
)"""


WORDS_WITHOUT_REPEATS_SQL = f"""
WITH {_word_windows_sql(20)},
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)"""

BASE_QUALITY_SQL = rf"""
WITH {_word_windows_sql(8)},
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeats) GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM worded)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)"""

UNIGRAM_SCORES_SQL = rf"""
WITH RECURSIVE checksums AS (
    SELECT doc_id, doc_id::VARCHAR AS digits, 0 AS bits, 4294967295::BIGINT AS state FROM documents
    UNION ALL
    SELECT doc_id, digits, bits + 1,
           xor(state >> 1, (xor(state, ascii(digits[bits // 8 + 1]) >> (bits % 8)) & 1) * 3988292384)
    FROM checksums WHERE bits < 8 * length(digits)
),
folds AS (SELECT doc_id, xor(state, 4294967295) % 7 = 2 AS held_out FROM checksums WHERE bits = 8 * length(digits)),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

LISTED_URL_RULES_SQL = """
WITH parts AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(suffix, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(suffix || prefix, length(suffix || prefix)) AS rule
FROM parts LEFT JOIN rules ON (host = suffix OR ends_with(host, '.' || suffix)) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""

LICENSE_PHRASES_SQL = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
found AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER ahead AS passage,
           CASE WHEN passage = 'under the mit license ' THEN 'mit'
                WHEN passage = 'apache license version 2 ' THEN 'apache-2'
                WHEN starts_with(passage, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM found WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id"""
