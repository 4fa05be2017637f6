WITH texts AS (
    SELECT doc_id, lang, source, coalesce(documents.text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS spelled
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT * FROM windows WHERE spelled IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(3) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, lang, source, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeated USING (doc_id)
), signals AS (
    SELECT doc_id, lang, source, base_failed, rules.*
    FROM measured, LATERAL (VALUES
        (1, 'word_length', word_chars / nullif(n_words, 0), 0.75, true),
        (2, 'symbols', n_symbols / nullif(n_words, 0), 0.04, false),
        (3, 'capitals', n_capitals / nullif(word_chars, 0), 0.08, false),
        (4, 'duplicate_lines', n_dup_lines / nullif(n_lines, 0), 0.2, false),
        (5, 'repeated_words', n_repeat_words / nullif(n_words, 0), 0.15, false)
    ) AS rules(number, name, signal, least_spread, two_sided)
), rounded AS (
    SELECT *, 0.99 * pow(1.01::DOUBLE / 0.99, ceil(ln(greatest(signal, 1e-9)) / ln(1.01::DOUBLE / 0.99))) AS value
    FROM signals WHERE NOT base_failed
), quartiles AS (
    SELECT DISTINCT {'lang': lang, 'source': source} AS own, name, CASE
        WHEN count(*) OVER by_source >= 200 THEN quantile_disc(value, [0.25, 0.75]) OVER by_source
        WHEN count(*) OVER by_language >= 200 THEN quantile_disc(value, [0.25, 0.75]) OVER by_language
        ELSE quantile_disc(value, [0.25, 0.75]) OVER (PARTITION BY name) END AS quartile
    FROM rounded
    WINDOW by_source AS (PARTITION BY name, lang, source), by_language AS (PARTITION BY name, lang)
), broken AS (
    SELECT doc_id, string_agg(signals.name, ',' ORDER BY number) AS names
    FROM signals JOIN quartiles ON own IS NOT DISTINCT FROM {'lang': lang, 'source': source} AND signals.name = quartiles.name
    WHERE signal > quartile[2] + 3 * greatest(quartile[2] - quartile[1], least_spread)
       OR two_sided AND signal < quartile[1] - 3 * greatest(quartile[2] - quartile[1], least_spread)
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND names IS NULL AS kept, coalesce(names, '') AS broken_rules
FROM measured LEFT JOIN broken USING (doc_id)
