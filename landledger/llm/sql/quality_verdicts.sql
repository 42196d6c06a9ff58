WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), stop_words AS (
    -- The commonest function words of English, German, French and Spanish.
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word
    FROM unnest(regexp_split_to_array(
        'a an and are as at be by for from have in is it of on or that the this to was with
         auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
         au dans de des du en est et la le les pour que qui sur un une
         con de del el en es la las los no para por que se un una y', '\s+')) AS listed(word)
), windows AS (
    SELECT *, word = lag(word) OVER in_text AS is_echo,
           string_agg(word, ' ') OVER (in_text ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS is_repeat FROM windows
), word_counts AS (
    SELECT doc_id, count(*) FILTER (is_covered) AS n_repeat_words,
           count(*) FILTER (is_echo) AS n_echo_words,
           count(*) FILTER (word IN (SELECT word FROM stop_words)) AS n_stop_words
    FROM (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
                        AS is_covered
          FROM judged)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, body, lines, n_echo_words, n_stop_words, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN word_counts USING (doc_id)
), verdicts AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 10 * len(regexp_extract_all(body, '\p{Lu}')) > 4 * word_chars THEN 'capitals' END,
        CASE WHEN 10 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) > 4 * word_chars
             THEN 'few_letters' END,
        CASE WHEN n_words >= 50 AND 100 * n_stop_words < 3 * n_words THEN 'few_stop_words' END,
        CASE WHEN 10 * n_echo_words > 3 * n_words THEN 'stuttering' END,
        CASE WHEN 10 * n_repeat_words > 2 * n_words THEN 'repeated_phrases' END,
        CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
        CASE WHEN n_words >= 50 AND 9 * len(lines)
                  < 10 * len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')])
             THEN 'bullet_lines' END,
        CASE WHEN n_words >= 50 AND 3 * len(lines)
                  < 10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')])
             THEN 'cut_off_lines' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM verdicts
