"""SQL fragments shared across queries, written for readability rather than performance."""

_SPACE = r"\t-\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"
_CASE_IGNORABLE = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}\x27.:\x{B7}\x{2018}\x{2019}]*"


def _replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{_SPACE}]+')"


def lower(text: str) -> str:
    """Lowercase ``text``. DuckDB maps one character at a time, so handle dotted capital I and final sigma first."""
    for _ in range(2):
        text = _replace(text, f"Σ({_CASE_IGNORABLE}{_CASED})", r"σ\1")
    text = _replace(text, f"({_CASED}{_CASE_IGNORABLE})Σ", r"\1ς")
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def strip_html(text: str) -> str:
    text = _replace(f"coalesce({text}, '')", r"<[^>\n]*>", " ")
    text = (
        f"replace(replace(replace({text}, '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<')"
    )
    return (
        f"replace(replace(replace({text}, '&gt;', '>'), '&quot;', '\"'), '&#39;', '''')"
    )


def remove_special_chars(text: str, keep_punctuation: bool = False) -> str:
    text = f"coalesce({text}, '')"
    for pattern in (f"(http|www)[^{_SPACE}]+", f"[^{_SPACE}]+@[^{_SPACE}]+", r"\p{Nd}"):
        text = _replace(text, pattern)
    return join_words(
        words(text if keep_punctuation else _replace(text, "[[:punct:]]"))
    )


def join_words(word_list: str) -> str:
    return f"coalesce(list_aggregate({word_list}, 'string_agg', ' '), '')"


def clean(text: str) -> str:
    return remove_special_chars(lower(strip_html(text)))


def remove_stop_words(word_list: str) -> str:
    """Filter out stop words. Requires the ``stop_list`` column from :data:`REVIEWS_WITH_STOP_LIST`."""
    return f"list_filter({word_list}, lambda w: NOT list_contains(stop_list, {lower('w')}))"


def lemmas(word_list: str) -> str:
    return f"""list_transform({word_list}, lambda w: CASE
        WHEN w LIKE '___%ing' THEN w[:-4] WHEN w LIKE '___%ed' OR w LIKE '___%ly' THEN w[:-3] ELSE w END)"""


def stems(word_list: str) -> str:
    return f"""list_transform({word_list}, lambda w: CASE
        WHEN w LIKE '___%tion' OR w LIKE '___%ness' THEN w[:-5] WHEN w LIKE '___%ing' THEN w[:-4]
        WHEN w LIKE '___%ed' THEN w[:-3] WHEN w LIKE '___%s' AND w NOT LIKE '%ss' THEN w[:-2] ELSE w END)"""


def preview(text: str, max_length: int) -> str:
    return f"CASE WHEN length({text}) > {max_length} THEN left({text}, {max_length}) || '...' ELSE {text} END"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def pad_sequence(token_ids: str) -> str:
    return f"list_resize({token_ids}[:200], 200, 0)"


def tokens(relation: str) -> str:
    """Explode an ``id, words`` relation into ``id, pos, word`` rows."""
    return f"(SELECT id, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM {relation})"


def encode_texts(relation: str, vocabulary: str) -> str:
    """Encode an ``id, words`` relation as ``id, ids`` using a ``word, token_id`` vocabulary relation."""
    return f"""(
        SELECT id, coalesce(ids, []) AS ids FROM {relation} LEFT JOIN (
            SELECT id, list(CASE WHEN token_id BETWEEN 1 AND 9999 THEN token_id::INT ELSE 1 END ORDER BY pos) AS ids
            FROM {tokens(relation)} LEFT JOIN {vocabulary} USING (word) GROUP BY id) USING (id))"""


def histogram(relation: str) -> str:
    """Bin a ``series, value`` relation into ``series, bin, bin_start, bin_end, n`` rows."""
    return f"""(
        WITH spans AS (
            SELECT series, if(min(value) = max(value), 0.5, 0)::DOUBLE AS margin,
                   min(value) - margin AS lo, max(value) + margin AS hi, list(value) AS members
            FROM {relation} GROUP BY series)
        SELECT series, bin::INT AS bin, lo + bin * ((hi - lo) / 50) AS bin_start,
               if(bin = 49, hi, lo + (bin + 1) * ((hi - lo) / 50)) AS bin_end,
               len(list_filter(members, lambda v: v >= lo + bin * ((hi - lo) / 50)
                                              AND (bin = 49 OR v < lo + (bin + 1) * ((hi - lo) / 50)))) AS n
        FROM (SELECT *, unnest(range(50)) AS bin FROM spans))"""


def density(relation: str, points: int, overhang: int) -> str:
    """Compute a Gaussian KDE of a ``series, value`` relation as ``series, point, x, density, bandwidth, members``."""
    return f"""(
        WITH spans AS (
            SELECT series, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, list(value) AS members,
                   min(value) - {overhang} * bandwidth AS lo, max(value) + {overhang} * bandwidth AS hi
            FROM {relation} GROUP BY series HAVING min(value) < max(value)),
        grid AS (
            SELECT *, lo + point * ((hi - lo) / {points - 1}) AS x
            FROM (SELECT *, unnest(range({points})) AS point FROM spans)),
        curves AS (
            SELECT *, list_avg(list_transform(members, lambda v: exp(-pow((x - v) / bandwidth, 2) / 2)))
                      / (bandwidth * sqrt(2 * pi())) AS height
            FROM grid)
        SELECT series, point::INT AS point, x, if(height < 1e-12, 0, height) AS density, bandwidth, members
        FROM curves)"""


REVIEWS_WITH_STOP_LIST = "(SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM reviews)"

REVIEW_WORDS_CTE = f"review_words AS (SELECT review_id AS id, sentiment, {words(clean('review'))} AS words FROM reviews)"

NEW_WORDS_CTE = f"""new_words AS (
    SELECT text_id AS id, *, {words(clean("body"))} AS words FROM (SELECT DISTINCT * FROM incoming_texts))"""

WORD_INDEX_CTE = f"""{REVIEW_WORDS_CTE}, word_index AS (
    SELECT word, 1 + row_number() OVER (ORDER BY count(*) DESC, min([id, pos])) AS token_id, count(*) AS occurrences
    FROM {tokens("review_words")} GROUP BY word
    UNION ALL SELECT '<OOV>', 1, NULL)"""

NEW_SEQUENCES_CTE = f"""{NEW_WORDS_CTE}, new_sequences AS (
    SELECT id AS text_id, len(ids)::INT AS n_tokens, {pad_sequence("ids")} AS sequence
    FROM {encode_texts("new_words", "saved_vocabulary")})"""
