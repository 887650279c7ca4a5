"""Detect benchmark items in a corpus, verbatim or with changed numbers, names and units, using only DataFrame functions.

Documents and items are normalized to templates in which numbers, names and units are typed placeholders (slots).
Template windows are joined by hash. Hits at the same offset form an alignment, which counts only if its slots are
substituted consistently: a value repeated in the item must map to a single value, and distinct names must stay distinct.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.execution import materialize
from tallyhouse.llm.texts import select_id_and_text

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, units of measure, and words that are capitalised only because they start a sentence.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
_UNIT_SYMBOLS = "$ € £ ¥ % ° mm cm km ft mi mg kg lb lbs oz ml mph kph sec min hr hrs percent".split()
_UNIT_NOUNS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon second
    minute hour day week month year cent dollar euro degree watt volt joule""".split()
_UNITS = [
    *_UNIT_SYMBOLS,
    *_UNIT_NOUNS,
    *(f"{noun}s" for noun in _UNIT_NOUNS),
    "inch",
    "inches",
    "foot",
    "feet",
]
_SENTENCE_STARTERS = """after an and as at but by calculate compute each every find for from he her his how if in is it of on
    she so suppose that the then there these they this to we what when where which who why with you""".split()

# Matches a run of letters, a number, a unit symbol, or a single CJK character (these scripts are written without spaces).
_CJK_RANGE = r"\x{3040}-\x{9FFF}"
_TOKEN_PATTERN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]]+|[0-9]+(?:[.,][0-9]+)*+|[$€£¥%°{_CJK_RANGE}]"
_BLOOM_FILTER_WORDS = 1 << 20
# Windows that occur more often than this in the benchmark are treated as common phrases.
_COMMON_PHRASE_THRESHOLD = 16


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that determine whether a document contains a benchmark item."""

    window: int = 8
    """Tokens per window. A shorter item forms a single window."""
    min_item_tokens: int = 4
    """Items with fewer tokens are considered too generic and never match."""
    min_fixed_tokens: int = 4
    """Minimum non-placeholder tokens for a window to match on its template alone. A window with fewer must match on
    its values, or align with a distinctive window, which is expanded if necessary."""
    min_tokens: int = 13
    """Number of matched tokens that counts as a leak, regardless of item length."""
    min_coverage: float = 0.8
    """Matched fraction of an item's tokens that counts as a leak, even below ``min_tokens``."""
    min_consistency: float = 0.75
    """Minimum fraction of an alignment's slots that must be substituted consistently."""

    def suffices(self, matched_tokens: Column, item_tokens: Column) -> Column:
        return (matched_tokens >= self.min_tokens) | (
            matched_tokens / item_tokens >= self.min_coverage
        )


def _placeholder(token: Column, lowered: Column) -> Column:
    is_capitalised = (token != lowered) & token.rlike(r"^\p{Lu}.*\p{Ll}")
    return (
        F.when(F.ascii(token).between(ord("0"), ord("9")), NUMBER)
        .when(
            lowered.isin(*_NUMBER_WORDS, *_UNITS),
            F.when(lowered.isin(_UNITS), UNIT).otherwise(NUMBER),
        )
        .when(is_capitalised & ~lowered.isin(_SENTENCE_STARTERS), NAME)
        .otherwise(lowered)
    )


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercased tokens (``values``) and a ``template`` array of the same length."""
    return (
        df.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0))
        .withColumn("values", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "values", _placeholder))
        .drop("text", "tokens")
    )


def _span(width: Column, first: Column, last: Column) -> Column:
    return F.struct(width.alias("width"), first.alias("first"), last.alias("last"))


def _expand_spans(rules: LeakRules) -> Column:
    """Build a wider span from each fixed token where a regular window is too short to reach ``min_fixed_tokens``."""
    lookahead = max(rules.min_fixed_tokens - 1, 0)

    def build_spans(positions: Column) -> Column:
        def span_width(i: Column) -> Column:
            return F.get(positions, i + lookahead) - F.get(positions, i) + 1

        sparse_idx = F.filter(
            F.sequence(F.lit(0), F.size(positions)),
            lambda i: span_width(i) > rules.window,
        )
        return F.transform(
            sparse_idx,
            lambda i: _span(span_width(i), F.get(positions, i), F.get(positions, i)),
        )

    fixed_positions = F.transform(
        "template", lambda token, i: F.when(~token.isin(NUMBER, NAME, UNIT), i + 1)
    )
    # Bind the positions to a lambda argument so they are evaluated only once.
    return F.transform(F.array(F.array_compact(fixed_positions)), build_spans)[0]


def _build_windows(templates: DataFrame, widths: Column, rules: LeakRules) -> DataFrame:
    """Build windows of the given widths, plus expanded ones, with ``start``, ``values``, ``template`` and ``hash``."""
    sliding_spans = F.transform(
        widths, lambda width: _span(width, F.lit(1), F.size("template") - width + 1)
    )
    return (
        templates.select("*", F.inline(F.concat(sliding_spans, _expand_spans(rules))))
        .withColumn(
            "start",
            F.explode(
                F.when(F.col("last") >= F.col("first"), F.sequence("first", "last"))
            ),
        )
        .drop("first", "last")
        .withColumns(
            {
                name: F.slice(name, F.col("start"), F.col("width"))
                for name in ("values", "template")
            }
        )
        .withColumn("hash", F.xxhash64("template"))
    )


def _with_join_key(windows: DataFrame, rules: LeakRules) -> DataFrame:
    """Add the join ``key``, which includes the values unless the template is distinctive (the ``telling`` column).

    Otherwise every sequence of numbers in the corpus would join with every sequence of numbers in the benchmark.
    """
    n_fixed = F.size(
        F.filter("template", lambda token: ~token.isin(NUMBER, NAME, UNIT))
    )
    join_key = F.when(F.col("telling"), F.col("hash")).otherwise(
        F.xxhash64("hash", "values")
    )
    return windows.withColumn("telling", n_fixed >= rules.min_fixed_tokens).withColumn(
        "key", join_key
    )


def _build_item_windows(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Build windows for each item's original and lowercased text, since names are undetectable in a single-case copy."""
    forms = F.array_distinct(F.array("text", F.lower("text")))
    case_variants = (
        items.distinct()
        .select("item_id", F.explode(forms).alias("text"))
        .withColumn("form", F.xxhash64("text"))
    )
    templates = with_template(case_variants).withColumn(
        "item_tokens", F.size("template")
    )
    templates = templates.filter(F.col("item_tokens") >= max(1, rules.min_item_tokens))
    windows = _with_join_key(
        _build_windows(
            templates, F.array(F.least("item_tokens", F.lit(rules.window))), rules
        ),
        rules,
    )
    return windows.withColumnsRenamed(
        {"start": "item_start", "values": "item_values", "template": "item_template"}
    )


def _apply_bloom_filter(
    windows: DataFrame, item_windows: DataFrame, hash_col: str
) -> DataFrame:
    """Drop most windows whose ``hash_col`` matches no item before any shuffle, using a broadcast Bloom filter table.

    The filter has at most ``_BLOOM_FILTER_WORDS`` rows of two integers, regardless of benchmark size.
    """
    # Avoid modulo: its result is nullable, so Spark would push a null check down to where each window still has its full text.
    word_idx = (
        F.shiftright(hash_col, 12).bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("word")
    )
    bits = F.expr(
        f"shiftleft(1L, int({hash_col} & 63)) | shiftleft(1L, int(shiftright({hash_col}, 6) & 63))"
    )
    bloom_filter = item_windows.groupBy(word_idx).agg(F.bit_or(bits).alias("mask"))
    probed = windows.select("*", word_idx).join(F.broadcast(bloom_filter), "word")
    return probed.filter(F.col("mask").bitwiseAND(bits) == bits).drop("word", "mask")


def _count_distinct_positions(positions: Column | str) -> Column:
    """Return an aggregate expression that counts the distinct positions across arrays."""
    return F.size(F.array_distinct(F.flatten(F.collect_set(positions))))


def _find_common_phrases(item_windows: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the ``item_id`` and ``key`` of frequent windows, for items where these alone cannot amount to a leak.

    Placeholder-heavy windows that continue a common phrase count toward its coverage, since they can match without
    any other window.
    """
    frequent_keys = (
        item_windows.groupBy("key")
        .count()
        .filter(F.col("count") > _COMMON_PHRASE_THRESHOLD)
    )
    covered_tokens = _count_distinct_positions(
        F.sequence("item_start", F.col("item_start") + F.col("width") - 1)
    )
    is_common = F.col("count").isNotNull()
    is_item_specific = F.col("telling") & ~is_common & (F.col("width") <= rules.window)
    window_spec = Window.partitionBy("item_id", "form").orderBy("item_start")
    return (
        item_windows.join(frequent_keys, "key", "left")
        .withColumn("run", F.count_if(is_item_specific).over(window_spec))
        .withColumn(
            "continues",
            F.bool_or(is_common).over(Window.partitionBy("item_id", "form", "run")),
        )
        .filter(is_common | (F.col("continues") & ~F.col("telling")))
        .withColumn("key", F.when(is_common, F.col("key")))
        .groupBy("item_id")
        .agg(
            F.collect_set("key").alias("keys"),
            rules.suffices(covered_tokens, F.min("item_tokens")).alias("enough"),
        )
        .filter("NOT enough")
        .select("item_id", F.explode("keys").alias("key"))
    )


def find_window_hits(texts: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    """Find matching windows per ``doc_id`` and ``item_id`` that may form a leak. Both inputs need a ``text`` column.

    Joining on a common phrase would pair every document that uses it with every item that does. It is therefore only
    looked up for pairs that share another window, since no other pair can reach the leak threshold. Likewise, a
    placeholder-heavy window is matched by template only where it aligns with an existing hit, so a sequence of
    different numbers elsewhere in the text is not treated as a copy.
    """
    item_windows = materialize(_build_item_windows(items, rules))
    widths = [
        row.width for row in item_windows.select("width").distinct().collect()
    ] or [rules.window]
    doc_windows = _apply_bloom_filter(
        _build_windows(with_template(texts), F.lit(widths), rules), item_windows, "hash"
    )
    doc_windows = materialize(
        _with_join_key(doc_windows, rules).select(
            "doc_id", "key", "telling", "start", "template", "values"
        )
    )
    candidate_windows = _apply_bloom_filter(
        doc_windows.drop("telling"), item_windows, "key"
    )
    common_phrases = materialize(_find_common_phrases(item_windows, rules))
    common_windows, other_windows = (
        item_windows.join(common_phrases, ["item_id", "key"], how)
        for how in ("left_semi", "left_anti")
    )
    direct_hits = candidate_windows.join(other_windows, "key")
    phrase_candidates = (
        direct_hits.select("doc_id", "item_id")
        .distinct()
        .join(common_windows, "item_id")
    )
    hits = direct_hits.unionByName(
        candidate_windows.join(phrase_candidates, ["doc_id", "key"])
    )
    hits = materialize(
        hits.filter("template = item_template AND (telling OR `values` = item_values)")
    )
    substituted_hits = (
        hits.selectExpr("doc_id", "form", "start - item_start AS offset")
        .distinct()
        .join(item_windows.filter("NOT telling"), "form")
        .withColumn("start", F.col("item_start") + F.col("offset"))
        .join(
            doc_windows.filter("NOT telling").drop("key", "telling"),
            ["doc_id", "start"],
        )
        .filter("template = item_template AND `values` != item_values")
    )
    return hits.unionByName(substituted_hits.drop("offset"))


def _slot_consistency(slots: Column) -> Column:
    """Return the fraction of slots whose substitution does not conflict with any other slot."""

    def has_conflict(slot: Column, other: Column) -> Column:
        same_item_value = slot["before"] == other["before"]
        same_doc_value = slot["now"] == other["now"]
        name_collision = (slot["kind"] == NAME) & same_doc_value & ~same_item_value
        return (slot["kind"] == other["kind"]) & (
            (same_item_value & ~same_doc_value) | name_collision
        )

    conflicting_slots = F.filter(
        slots, lambda slot: F.exists(slots, lambda other: has_conflict(slot, other))
    )
    return 1 - F.size(conflicting_slots) / F.greatest(F.size(slots), F.lit(1))


def _merge_aligned_hits(hits: DataFrame) -> DataFrame:
    """Merge hits with the same offset between a document and an item. Group size is bounded by the item length.

    At each offset, keep the item's case variant that matches the most tokens.
    """
    tokens = F.transform(
        "template",
        lambda kind, i: F.struct(
            (F.col("item_start") + i).alias("position"),
            kind.alias("kind"),
            F.get("item_values", i).alias("before"),
            F.get("values", i).alias("now"),
        ),
    )
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    positions = F.array_sort("tokens.position").alias("positions")
    return (
        hits.groupBy("doc_id", "item_id", "form", "item_tokens", offset)
        .agg(F.array_distinct(F.flatten(F.collect_set(tokens))).alias("tokens"))
        .withColumn(
            "slots",
            F.filter("tokens", lambda token: token["kind"].isin(NUMBER, NAME, UNIT)),
        )
        .withColumn(
            "verbatim", F.forall("slots", lambda slot: slot["before"] == slot["now"])
        )
        .withColumn(
            "consistency",
            F.when(F.col("verbatim"), 1.0).otherwise(_slot_consistency(F.col("slots"))),
        )
        .groupBy("doc_id", "item_id", "offset")
        .agg(
            F.max(
                F.struct(
                    F.size("tokens"),
                    "consistency",
                    "verbatim",
                    "item_tokens",
                    positions,
                )
            ).alias("best")
        )
        .select("doc_id", "item_id", "best.*")
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find leaked benchmark items, producing one row per matching document and item.

    Returns ``doc_id``, ``item_id``, ``matched_tokens``, ``coverage`` (fraction of the item matched), ``consistency``
    and ``verbatim`` (no slot value changed). Case, whitespace and punctuation are ignored, except to detect names.

    Null and empty texts never match, on either side, and long texts are searched in full. Rows that share an id are
    treated as one document or item, so duplicate rows have no effect. A null item id is reported as null; documents
    with a null id are skipped. The result is empty if either input is empty, and other columns are ignored.
    """
    items = select_id_and_text(benchmark, item_id_col, item_text_col).withColumnRenamed(
        "doc_id", "item_id"
    )
    texts = select_id_and_text(documents, id_col, text_col).filter(
        F.col("doc_id").isNotNull()
    )
    matched_tokens = _count_distinct_positions("positions")
    return (
        _merge_aligned_hits(find_window_hits(texts, items, rules))
        .filter(F.col("consistency") >= rules.min_consistency)
        .groupBy("doc_id", "item_id")
        .agg(
            matched_tokens.alias("matched_tokens"),
            (matched_tokens / F.max("item_tokens")).alias("coverage"),
            F.min("consistency").alias("consistency"),
            F.bool_and("verbatim").alias("verbatim"),
            rules.suffices(matched_tokens, F.max("item_tokens")).alias("enough"),
        )
        .filter("enough")
        .drop("enough")
    )


def flag_leaks(
    documents: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Summarize ``find_leaks`` per input row: ``contaminated``, ``n_items`` and metrics for the highest-coverage item.

    Coverage ties are broken by the largest item id. Clean documents have a null item and zero coverage.
    """
    best_match = F.max(F.struct("coverage", "item_id", "matched_tokens", "verbatim"))
    summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    doc_ids = documents.select(F.col(id_col).cast("long").alias("doc_id"))
    return doc_ids.join(summary, "doc_id", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        "best.verbatim",
    )
