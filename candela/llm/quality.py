"""Quality rules: how far a document's characters and words stray from its language.

Two histograms describe a document: the share of each character class, and the
share of each common word among its words.  A language reference holds the same
two histograms summed over a language's documents.  A document is kept when the
Jensen-Shannon distance to the nearest reference stays under a limit for both
histograms.  Languages without listed common words get theirs from the documents,
and are compared with their own reference only.  Short documents have histograms too coarse to judge, so each test
has a minimum length and passes below it.

Everything runs as DataFrame expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.corpus import read_table, written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
CHAR_CLASSES = ("lower", "upper", "digit", "space", "symbol", "other")
# The most common function words of some languages; others are learned.
COMMON_WORDS = {
    "en": "the of and to a in is it that was for on".split(),
    "de": "der die und in den von zu das mit sich des auf".split(),
    "fr": "de la le et les des en un du une que est".split(),
    "es": "de la que el en y a los del se las por".split(),
}
ALL_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
LEARNED_WORDS = 12

# Distances lie between 0 (equal histograms) and 1 (nothing in common).
MAX_CHAR_DISTANCE = 0.23
MAX_WORD_DISTANCE = 0.285
MIN_CHARS = 200
MIN_WORDS = 80
MIN_REFERENCE_DOCS = 5  # fewer would be compared with little but themselves


def _joined(hashes: Column, step: int) -> Column:
    """Hash of each entry with the one ``step`` places on; the tail joins nulls."""
    return F.zip_with(
        hashes, F.slice(hashes, F.lit(step + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b)
    )


def _repeats(hashes: Column, width: int) -> Column:
    """Whether two full windows of ``width`` words have the same hash."""
    full = F.slice(hashes, F.lit(1), F.greatest(F.lit(0), F.size(hashes) - (width - 1)))
    return F.size(F.array_distinct(full)) < F.size(full)


def learned_words(docs: DataFrame) -> dict[str, list[str]]:
    """For each language not in :data:`COMMON_WORDS`, the words with the largest mean share.

    Every document counts the same, however long.
    """
    others = docs.where(F.col("lang").isNotNull() & ~F.col("lang").isin(list(COMMON_WORDS)))
    if others.select("lang").isEmpty():
        return {}
    words = others.select("lang", F.split(F.btrim("text", F.lit(SPACES)), r"[\x20\x09-\x0D]+").alias("words"))
    words = words.select("lang", F.floor(1e9 / F.size("words")).alias("share"), F.explode("words").alias("word"))
    shares = words.where("word <> ''").groupBy("lang", "word").agg(F.sum("share").alias("share"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "word"))
    found: dict[str, list[str]] = {}
    for row in shares.withColumn("rank", rank).where(F.col("rank") <= LEARNED_WORDS).collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return found


def _by_language(values: dict[str, list]) -> Column:
    """The entry of ``values`` for the row's language, or null."""
    pairs = [x for lang, v in values.items() for x in (F.lit(lang), F.array(*map(F.lit, v)))]
    return F.try_element_at(F.create_map(*pairs), F.col("lang"))


def measured(docs: DataFrame, learned: dict[str, list[str]] | None = None) -> DataFrame:
    """One row of counts per document; a null text counts as empty.

    ``chars`` holds the characters of each of :data:`CHAR_CLASSES`, ``common``
    the occurrences of each of :data:`ALL_WORDS`, or of the language's
    ``learned`` words.
    """
    size = lambda c: F.length(c).cast("long")
    d = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    # Lower-case letters are most of a text; the later counts read what is left.
    d = d.withColumn("rest", F.regexp_replace("text", r"\p{Ll}+", ""))
    d = d.withColumn("marks", F.regexp_replace("rest", r"[\p{Lu}\x20\x09-\x0D]+", ""))
    d = d.withColumn("n_spaces", size(F.regexp_replace("rest", r"[^\x20\x09-\x0D]+", "")))
    d = d.withColumn("n_symbols", size("marks") - size(F.translate("marks", SYMBOLS, "")))
    d = d.withColumn("n_digits", size("marks") - size(F.translate("marks", "0123456789", "")))
    words = F.split(F.btrim("text", F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    d = d.withColumn("words", F.when(words[0] != "", words).otherwise(F.array().cast("array<string>")))
    d = d.withColumn("n_words", F.size("words").cast("long"))

    line = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    d = d.withColumn("lines", line)
    d = d.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))

    # Windows double from 1 to 4 words.  Texts without a repeated 4-word window,
    # which are most, have no repeated 8-word one and stop there.
    d = d.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    d = d.withColumn("hashes", _joined(F.col("hashes"), 1))
    d = d.withColumn("hashes", _joined(F.col("hashes"), 2))
    d = d.withColumn("hashes", F.when(_repeats(F.col("hashes"), 4), _joined(F.col("hashes"), 4)))
    d = d.withColumn(
        "n_repeat_words",
        F.when(
            _repeats(F.col("hashes"), WINDOW),
            _words_in_repeats(F.slice("hashes", F.lit(1), F.size("hashes") - (WINDOW - 1))),
        ).otherwise(F.lit(0).cast("long")),
    )

    common = F.filter("words", lambda w: w.isin(ALL_WORDS))
    d = d.withColumn("common", F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")))
    counts = [
        ((F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("double")
        for w in ALL_WORDS
    ]
    counted = F.array(*counts)
    if learned:
        own = F.transform(
            _by_language(learned), lambda w: F.size(F.filter("words", lambda x: x == w)).cast("double")
        )
        counted = F.when(F.col("lang").isin(list(learned)), own).otherwise(counted)
    chars = {
        "lower": size("text") - size("rest"),
        "upper": size("rest") - size("marks") - F.col("n_spaces"),
        "digit": F.col("n_digits"),
        "space": F.col("n_spaces"),
        "symbol": F.col("n_symbols"),
        "other": size("marks") - F.col("n_symbols") - F.col("n_digits"),
    }
    return d.select(
        "doc_id",
        "lang",
        "n_words",
        (size("text") - F.col("n_spaces")).alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.array(*[chars[c].cast("double") for c in CHAR_CLASSES]).alias("chars"),
        counted.alias("common"),
    )


def _words_in_repeats(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more.

    Sorted by hash, equal windows are neighbours.  Sorted by place again, each
    repeated window adds the words up to the next one, at most its own length.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.transform(
        F.array(placed),
        lambda s: F.filter(
            s,
            lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]),
        ),
    )
    places = F.transform(pairs, lambda s: F.sort_array(F.transform(s, lambda x: x["i"])))
    covered = F.transform(
        places,
        lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda total, step: total + step,
        ),
    )
    return F.get(covered, F.lit(0))


def base_failed() -> Column:
    """Too short, or over 30 % of the words lie in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _word_shares(common: Column, n_words: Column) -> Column:
    """Shares of the common words, and last of all other words."""
    rest = n_words - F.aggregate(common, F.lit(0.0), lambda a, x: a + x)
    return F.transform(F.concat(common, F.array(rest)), lambda x: x / n_words)


def _char_shares(chars: Column) -> Column:
    total = F.aggregate(chars, F.lit(0.0), lambda a, x: a + x)
    return F.transform(chars, lambda x: x / total)


def language_references(measures: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Median character and word shares of each language's documents.

    From all documents that pass the base rules and are long enough to judge;
    a language with fewer than :data:`MIN_REFERENCE_DOCS` has no reference.
    """
    usable = measures.where(F.col("lang").isNotNull() & ~base_failed() & (F.col("n_words") >= MIN_WORDS)).select(
        "lang",
        _char_shares(F.col("chars")).alias("c"),
        _word_shares(F.col("common"), F.col("n_words")).alias("w"),
    )
    n_shares = max(len(ALL_WORDS), LEARNED_WORDS) + 1
    medians = usable.groupBy("lang").agg(
        F.count("*").alias("n"),
        F.array(*[F.percentile_approx(F.col("c")[i], 0.5) for i in range(len(CHAR_CLASSES))]).alias("c"),
        F.array(*[F.percentile_approx(F.get("w", F.lit(i)), 0.5) for i in range(n_shares)]).alias("w"),
    )
    return {
        r["lang"]: (_scaled(r["c"]), _scaled([x for x in r["w"] if x is not None]))
        for r in medians.where(F.col("n") >= MIN_REFERENCE_DOCS).orderBy("lang").collect()
    }


def _scaled(shares: list[float]) -> list[float]:
    return [x / sum(shares) for x in shares]


def jensen_shannon(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of the same bins."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(
        shares,
        reference,
        lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2),
    )
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def _distance(shares: Column, references: dict[str, list[float]]) -> Column:
    """Distance to the nearest listed language, or to a learned one's own reference.

    Null for documents whose language has no reference.
    """
    listed = {lang: r for lang, r in references.items() if lang in COMMON_WORDS}
    learned = {lang: r for lang, r in references.items() if lang not in COMMON_WORDS}
    distance = F.lit(None).cast("double")
    if learned:
        own = jensen_shannon(shares, _by_language(learned))
        distance = F.when(F.col("lang").isin(list(learned)), own)
    if listed:
        each = [jensen_shannon(shares, F.array(*map(F.lit, r))) for r in listed.values()]
        nearest = F.least(*each) if len(each) > 1 else each[0]
        distance = F.when(F.col("lang").isin(list(listed)), nearest).otherwise(distance)
    return distance


def quality_verdicts(
    docs: DataFrame,
    max_char_distance: float = MAX_CHAR_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are left
    out.  A null or empty text has no words and fails the base rules.  Very long
    texts are measured whole.  Repeated rows each get a row, and an empty table none.  Where the language is null or has no reference, only the
    base rules decide.
    """
    measures = written(measured(docs, learned_words(docs)), "quality-measures")
    references = language_references(measures)
    long_chars = F.aggregate("chars", F.lit(0.0), lambda a, x: a + x) >= MIN_CHARS
    far = measures.withColumn(
        "char_distance",
        F.when(long_chars, _distance(_char_shares(F.col("chars")), {x: c for x, (c, _) in references.items()})),
    ).withColumn(
        "word_distance",
        F.when(
            F.col("n_words") >= MIN_WORDS,
            _distance(_word_shares(F.col("common"), F.col("n_words")), {x: w for x, (_, w) in references.items()}),
        ),
    )
    usual = (F.coalesce("char_distance", F.lit(0.0)) <= max_char_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance
    )
    return far.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & usual).alias("kept"),
        "char_distance",
        "word_distance",
    )


def quality_verdicts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts of the ``documents`` table."""
    return quality_verdicts(read_table(spark, folder, "documents"))
