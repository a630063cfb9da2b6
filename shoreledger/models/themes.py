"""Extract recurring themes from citizens' notes and check whether the form's report types cover them.

A theme is a phrase of any length that occurs in several notes and is not just a subphrase of a longer one. Unlike the
word lists of a topic model, these phrases are directly readable and deterministic.

Short phrases are counted exhaustively. Longer ones are built by merging consecutive, overlapping frequent n-grams.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.functions.sql import literal
from shoreledger.functions.text import fold_case_and_accents
from shoreledger.models.report_types import FALLBACK_TYPE, filter_reports_with_notes
from shoreledger.operators.groups import aggregate_by, with_group_aggregates
from shoreledger.operators.joins import skew_join
from shoreledger.sources.workspace import staged

# Spanish articles, prepositions and pronouns. A phrase cannot start or end with one.
STOP_WORDS = (
    "a",
    "al",
    "con",
    "de",
    "del",
    "el",
    "en",
    "la",
    "las",
    "le",
    "lo",
    "los",
    "o",
    "para",
    "por",
    "que",
    "se",
    "su",
    "un",
    "una",
)

WINDOW_WORDS = 6

# A phrase is dropped as a subphrase if a single longer phrase accounts for at least this share of its notes.
FRAGMENT_SHARE = 0.8

# A theme is covered by a report type if at least this share of its labelled reports have that type.
COVERED_SHARE = 0.5

# Clauses are delimited by punctuation, line breaks and the Spanish 'y' ('and').
_CLAUSE_DELIMITER = r"[^\p{L}\p{N} \t]+|\by\b"

_STOP_WORD_PATTERN = f"(?:{'|'.join(STOP_WORDS)})"
_EDGE_STOP_WORDS_PATTERN = literal(
    rf"^(?:{_STOP_WORD_PATTERN}(?: |\z))++|(?<! {_STOP_WORD_PATTERN})(?: {_STOP_WORD_PATTERN}(?= |\z))++\z"
)

_REPORT_COLUMNS = ["report_id", "known_type", "time"]


def extract_note_themes(reports: DataFrame, min_reports: int = 3) -> DataFrame:
    """Return one row per theme that occurs in at least `min_reports` notes, regardless of the total number of notes.

    Single words are too unspecific on their own, so they count only in notes where they form an entire clause.

    `usual_type` is the theme's most common report type, and `usual_type_share` is its share of the labelled reports.
    `coverage` is 'covered' if that type accounts for the theme, 'filed_as_other' for a problem the form has no type for,
    and 'across_types' for context that spans several types, such as a location or the wind.
    """
    reports_with_notes = filter_reports_with_notes(reports)
    n_notes = reports_with_notes.count()
    clauses = staged(_split_clauses(reports_with_notes))
    stats_by_type = aggregate_by(
        _extract_short_phrases(clauses)
        .union(_extract_long_phrases(clauses, min_reports))
        .distinct(),
        ["theme", "known_type"],
        n_reports="count(*)",
        first_seen="min(time)",
        last_seen="max(time)",
        example_report_id="min(report_id)",
    )
    phrase_stats = aggregate_by(
        stats_by_type,
        ["theme"],
        n_reports="sum(n_reports)",
        n_typed="sum(n_reports) FILTER (WHERE known_type IS NOT NULL)",
        usual="min(struct(-n_reports AS rarity, known_type)) FILTER (WHERE known_type IS NOT NULL)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        example_report_id="min(example_report_id)",
    )
    frequent_phrases = staged(phrase_stats.filter(F.col("n_reports") >= min_reports))
    themes = _drop_subphrases(frequent_phrases).selectExpr(
        "*", "-usual.rarity / n_typed AS usual_type_share"
    )
    coverage_sql = f"""CASE WHEN usual_type_share < {COVERED_SHARE} THEN 'across_types'
                        WHEN usual.known_type <> '{FALLBACK_TYPE}' THEN 'covered' ELSE 'filed_as_other' END"""
    return themes.selectExpr(
        "theme",
        "n_reports",
        f"n_reports / {max(n_notes, 1)} AS share_of_notes",
        "usual.known_type AS usual_type",
        "usual_type_share",
        f"{coverage_sql} AS coverage",
        "first_seen",
        "last_seen",
        "example_report_id",
    )


def _split_clauses(reports: DataFrame) -> DataFrame:
    """Split each report's notes into one row per distinct clause, with its `clause_no` and `words`."""
    clauses = reports.withColumn(
        "time", F.coalesce("happened_at", "created_at")
    ).select(
        *_REPORT_COLUMNS,
        F.posexplode(
            F.array_distinct(F.split(fold_case_and_accents("notes"), _CLAUSE_DELIMITER))
        ).alias("clause_no", "clause"),
    )
    return clauses.select(
        *_REPORT_COLUMNS,
        "clause_no",
        F.regexp_extract_all("clause", F.lit(r"\S+"), 0).alias("words"),
    )


def _extract_short_phrases(clauses: DataFrame) -> DataFrame:
    """Return each report's phrases of up to `WINDOW_WORDS` words, one per row as `theme`."""
    trimmed_clause_sql = _trim_stop_words("array_join(words, ' ')")
    phrases = clauses.selectExpr(
        *_REPORT_COLUMNS,
        "words",
        f"NOT contains({trimmed_clause_sql}, ' ') AS is_one_word",
    ).selectExpr(
        *_REPORT_COLUMNS, "is_one_word", f"explode({_word_ngrams('words')}) AS theme"
    )
    valid_phrases = phrases.filter(
        f"theme = {_trim_stop_words('theme')} AND (is_one_word OR contains(theme, ' '))"
    )
    return valid_phrases.select(*_REPORT_COLUMNS, "theme")


def _extract_long_phrases(clauses: DataFrame, min_reports: int) -> DataFrame:
    """Return each report's maximal runs of consecutive frequent n-grams, one per row as `theme`.

    Each n-gram frequency in a clause is used as a threshold, so a common phrase is also found inside a rarer one.
    """
    ngram_sql = _run("words", "at", f"at + {WINDOW_WORDS - 1}")
    ngram_array_sql = (
        f"transform(sequence(0, size(words) - {WINDOW_WORDS}), at -> {ngram_sql})"
    )
    ngrams = clauses.filter(f"size(words) > {WINDOW_WORDS}").selectExpr(
        *_REPORT_COLUMNS, "clause_no", f"posexplode({ngram_array_sql}) AS (at, phrase)"
    )
    frequent_ngrams = with_group_aggregates(
        ngrams, ["phrase"], n="count(DISTINCT report_id)"
    ).filter(F.col("n") >= min_reports)
    clause_key = [*_REPORT_COLUMNS, "clause_no"]
    ngrams_by_threshold = frequent_ngrams.withColumn(
        "levels", F.collect_set("n").over(Window.partitionBy(*clause_key))
    ).selectExpr(
        *clause_key,
        "at",
        "phrase",
        "explode(filter(levels, level -> level <= n)) AS level",
    )
    position_window = Window.partitionBy(*clause_key, "level").orderBy("at")
    runs = aggregate_by(
        ngrams_by_threshold.withColumn(
            "run", F.col("at") - F.row_number().over(position_window)
        ),
        [*clause_key, "level", "run"],
        lead=f"substring_index(min_by(phrase, at), ' ', {WINDOW_WORDS - 1})",
        last_words="sort_array(collect_list(struct(at, substring_index(phrase, ' ', -1) AS word))).word",
    )
    theme_sql = _trim_stop_words("concat_ws(' ', lead, last_words)")
    return runs.selectExpr(*_REPORT_COLUMNS, f"{theme_sql} AS theme").filter(
        "contains(theme, ' ')"
    )


def _drop_subphrases(phrases: DataFrame) -> DataFrame:
    """Drop phrases contained verbatim in a longer phrase that has at least `FRAGMENT_SHARE` of their report count.

    The full containment check runs only on longer phrases that contain both the phrase's first and last n-gram.
    """
    tokenized = phrases.selectExpr(
        "*", "split(theme, ' ') AS words", "sha2(theme, 256) AS id"
    )
    ngrams = tokenized.selectExpr(
        "struct(id, n_reports, size(words) AS n_words) AS whole",
        f"explode(array_distinct({_word_ngrams('words')})) AS part",
    )
    boundary_ngrams_sql = f"array(substring_index(theme, ' ', {WINDOW_WORDS}), substring_index(theme, ' ', -{WINDOW_WORDS}))"
    boundary_ngrams = tokenized.selectExpr(
        "id", "size(words) AS n_words", f"explode({boundary_ngrams_sql}) AS part"
    )
    ngram_matches = skew_join(ngrams, boundary_ngrams, ["part"], "inner").filter(
        "whole.n_words > n_words"
    )
    candidates = aggregate_by(ngram_matches, ["id", "whole"], n_ends="count(*)").filter(
        "n_ends = 2"
    )
    texts = tokenized.selectExpr("id", "concat(' ', theme, ' ') AS text")
    pairs = skew_join(
        candidates.selectExpr("*", "whole.id AS whole_id"), texts, ["id"], "inner"
    )
    pairs = skew_join(
        pairs, texts.toDF("whole_id", "whole_text"), ["whole_id"], "inner"
    )
    longer_phrase_counts = aggregate_by(
        pairs.filter("contains(whole_text, text)"),
        ["id"],
        n_in_longer="max(whole.n_reports)",
    )
    return tokenized.join(longer_phrase_counts, "id", "left").filter(
        f"coalesce(n_in_longer, 0) < {FRAGMENT_SHARE} * n_reports"
    )


def _word_ngrams(words: str) -> str:
    """Build a SQL expression for all n-grams of up to `WINDOW_WORDS` words in a word array."""
    end_indices_sql = f"sequence(at, least(at + {WINDOW_WORDS}, size({words})) - 1)"
    return f"flatten(transform({words}, (word, at) -> transform({end_indices_sql}, stop -> {_run(words, 'at', 'stop')})))"


def _run(words: str, first_index: str, last_index: str) -> str:
    # Avoid `slice`, which would copy the whole clause for every n-gram.
    return f"array_join(transform(sequence({first_index}, {last_index}), place -> {words}[place]), ' ')"


def _trim_stop_words(phrase: str) -> str:
    return f"regexp_replace({phrase}, {_EDGE_STOP_WORDS_PATTERN}, '')"
