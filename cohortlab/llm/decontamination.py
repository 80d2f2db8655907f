"""Find benchmark items in documents, even with other numbers, names and units.

Both sides are reduced to templates, in which such words are typed placeholders: "Mia walks 3 km"
becomes "<name> walks <number> <unit>". Windows of the templates are hash-joined. The windows that
line up between a document and an item must then fill the slots consistently: where the item says
"Mia" twice, the document has to use one name twice.

Everything here is a built-in Spark function. With a benchmark of the usual size, which is measured
and then broadcast, the corpus is scanned once and only matching windows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import SettingsError
from cohortlab.runtime.joins import attach
from cohortlab.runtime.workspace import checkpoint_with_metrics

INDEX_ROW_BYTES = 128

# With fewer fixed words, an item's full template would match any table of numbers or list of names.
MIN_FIXED_WORDS = 2

# A token is a number with its separators, or a run of letters. Punctuation is ignored.
TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+"

# Spelled-out numbers, and the units that may follow a number, in lowercase.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yard mile mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint gallon mph kph
    ms s sec second min minute h hr hour day week month year
    cent dollar euro yen usd eur gbp percent degree watt volt joule byte kb mb gb
""".split()


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``enough_tokens`` of the item's tokens,
    or the fraction ``enough_share`` of them. Items shorter than a window must match in full, and
    items with fewer than ``shortest_item`` tokens are skipped as too generic. A window in which
    over half the tokens are slots counts only if it matches verbatim, or is part of a matching
    template span that contains half a window of fixed words or covers the whole item. Items with
    fewer than ``MIN_FIXED_WORDS`` fixed words are the only ones that must match verbatim.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.6
    shortest_item: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.shortest_item <= self.window:
            raise SettingsError(
                "The shortest item has between one token and a window of them."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Find the benchmark items (``item_id, text``) in each document (``doc_id, text``).

    Returns ``doc_id, item_id, n_matched, coverage, reparameterised``: the count and fraction of the
    item's tokens that matched, and whether any of them matched only with different slot values.
    Null and blank texts match nothing, and long texts are not truncated. Rows with the same id are
    treated as one, rows with a null id are skipped, and other columns are ignored. The result is
    empty if either input is empty.
    """
    matches = find_matching_windows(docs, benchmark, rules)
    by_token = _find_covered_tokens(matches).groupBy(
        "doc_id", "item_id", "item_tokens", "token"
    )
    per_item = (
        by_token.agg(F.max("verbatim").alias("verbatim"))
        .groupBy("doc_id", "item_id", "item_tokens")
        .agg(
            F.count("*").alias("n_matched"),
            (~F.min("verbatim")).alias("reparameterised"),
        )
        .withColumn("coverage", F.col("n_matched") / F.col("item_tokens"))
    )
    is_match = (F.col("n_matched") >= rules.enough_tokens) | (
        F.col("coverage") >= rules.enough_share
    )
    return per_item.where(is_match).select(
        "doc_id", "item_id", "n_matched", "coverage", "reparameterised"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the highest-coverage item, if any, for each row.

    That item is reported as ``item_id, coverage, reparameterised``; ties go to the smaller id.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "reparameterised"),
        F.struct(-F.col("coverage"), "item_id"),
    )
    matches = find_contamination(docs, benchmark, rules).groupBy("doc_id")
    per_doc = matches.agg(
        F.count_distinct("item_id").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.select("doc_id")
        .join(per_doc, "doc_id", "left")
        .fillna(0, ["n_items"])
        .select(
            "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents matched by :func:`find_contamination`, preserving all columns."""
    matched_ids = find_contamination(docs, benchmark, rules).select("doc_id").distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return attach(rows, matched_ids, ["doc_id"], salt_by=["doc_id"], how="anti").select(
        "row.*"
    )


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Join each document window to the benchmark windows with the same template.

    Tables of numbers and lists of names all share a few templates. To avoid a Cartesian product of
    such windows, the join key also includes ``context``, a hash of either a longer template span or
    the window's words.
    """
    index, metrics = checkpoint_with_metrics(
        _build_benchmark_index(benchmark, rules),
        n_bytes=F.sum(
            F.octet_length("item_words") + F.octet_length("kinds") + INDEX_ROW_BYTES
        ),
        widths=F.collect_set("width"),
    )
    join_lookup = partial(
        attach, salt_by=["doc_id"], lookup_bytes=metrics["n_bytes"] or 0
    )
    widths = sorted(metrics["widths"] or [rules.window])
    templates = _build_templates(
        docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).dropna()
    )
    windows = _explode_windows(templates.withColumn("width", F.explode(F.lit(widths))))
    candidates = join_lookup(
        windows.drop("tokens", "template"), _group_probes_by_key(index), ["key"]
    )
    return join_lookup(
        _resolve_probe_contexts(candidates),
        index.drop("anchor_key", "probe"),
        ["key", "context"],
    )


def template(words: Column) -> Column:
    """Convert space-separated tokens to a lowercase template with a placeholder for each slot.

    Any capitalised word is treated as a name, regardless of what precedes it, so a passage has the
    same template wherever it appears. A unit is a unit name or symbol directly after a number.
    """
    padded = F.concat(F.lit(" "), words)
    number_words = "|".join(NUMBER_WORDS)
    units = "|".join(UNITS)
    numbers_masked = F.regexp_replace(
        padded, rf" (?:[0-9]\S*+|(?i:{number_words})(?!\S))", " <number>"
    )
    units_masked = F.regexp_replace(
        numbers_masked, rf"<number> (?i:{units})s?(?!\S)", "<number> <unit>"
    )
    return F.ltrim(
        F.lower(F.regexp_replace(units_masked, r" \p{Lu}\p{Ll}\S*+", " <name>"))
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the equal-length arrays ``tokens`` and ``template``."""
    tokens = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    ).drop("text")
    return tokens.withColumn(
        "template", F.split(template(F.array_join("tokens", " ")), " ")
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Explode into windows of ``width`` tokens with ``position``, template hash ``key`` and ``words``.

    A shorter text yields one window. Spark computes ``words`` only for rows that pass a broadcast
    join.
    """
    n_windows = F.greatest(F.size("template") - F.col("width") + 1, F.lit(1))
    return templates.withColumn(
        "position", F.explode(F.sequence(F.lit(1), n_windows))
    ).withColumns(
        {
            "key": F.xxhash64(F.slice("template", "position", "width")),
            "words": F.lower(F.array_join(F.slice("tokens", "position", "width"), " ")),
        }
    )


def _build_benchmark_index(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Index each item's windows, plus a variant without name slots to match lowercased copies.

    A window has one row per ``context`` in which it can match. Its ``probe`` holds positions
    relative to a window with the ``anchor_key``: the window itself is at ``offset``, and its context
    is the ``span`` windows starting at ``lead``.
    """
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    items = _build_templates(
        benchmark.select("item_id", "text").dropna().select("item_id", case_variants)
    )
    with_width = items.withColumn(
        "width", F.least(F.size("tokens"), F.lit(rules.window))
    )
    positions = F.sequence(F.lit(1), F.size("tokens"))
    eligible_items = with_width.where(
        F.col("width") >= rules.shortest_item
    ).withColumns(
        {
            "keys": F.transform(
                positions, lambda pos: F.xxhash64(F.slice("template", pos, "width"))
            ),
            "fixed": F.filter(
                positions, lambda pos: ~F.element_at("template", pos).startswith("<")
            ),
        }
    )
    probe = F.struct(
        (F.col("position") - F.col("anchor")).alias("offset"),
        (F.col("start") - F.col("anchor")).alias("lead"),
        "span",
        "by_words",
    )
    return (
        _explode_windows(eligible_items)
        .select("*", F.inline(_context_spans(rules)))
        .withColumn("probe", probe)
        .select(
            "key",
            _context_hash(F.col("start")).alias("context"),
            F.element_at("keys", F.col("anchor")).alias("anchor_key"),
            "probe",
            "item_id",
            "width",
            F.size("tokens").alias("item_tokens"),
            F.col("position").alias("item_position"),
            F.col("words").alias("item_words"),
            F.array_join(F.slice("template", "position", "width"), " ").alias("kinds"),
        )
        .distinct()
    )


def _context_spans(rules: MatchRules) -> Column:
    """Return the spans of an item that identify a window, each as ``span`` windows from ``start``.

    A window with enough fixed words needs no extra context. Any other window is identified by its
    words, and by each minimal extension (left, right or both) that contains enough fixed words,
    falling back to the whole item. A span's ``anchor`` is its window with the most fixed words.
    """
    position = F.col("position")
    width = F.col("width")
    n_fixed = F.size("fixed")
    min_fixed = (rules.window + 1) // 2
    n_before_start = F.size(F.filter("fixed", lambda pos: pos < position))
    n_before_end = F.size(F.filter("fixed", lambda pos: pos < position + width))
    mostly_slots = n_before_end - n_before_start < min_fixed

    def build_span(
        start: Column, last: Column, anchor: Column, by_words: Column
    ) -> Column:
        fields = {
            "start": start,
            "span": last - start + 1,
            "anchor": anchor,
            "by_words": by_words,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_anchored_span(
        start: Column, last: Column, fixed_positions: Column
    ) -> Column:
        def score_anchor(word_pos: Column) -> Column:
            first = F.least(word_pos, last)
            covered = F.filter(
                fixed_positions, lambda pos: pos.between(first, first + width - 1)
            )
            return F.struct(F.size(covered).alias("n_fixed"), first.alias("first"))

        return build_span(
            start,
            last,
            F.array_max(F.transform(fixed_positions, score_anchor))["first"],
            F.lit(False),
        )

    def extend_window(offset: Column) -> Column:
        fixed_positions = F.slice("fixed", offset + 1, min_fixed)
        last = F.greatest(position, F.array_max(fixed_positions) - width + 1)
        return build_anchored_span(
            F.least(position, F.array_min(fixed_positions)), last, fixed_positions
        )

    offsets = F.sequence(
        F.greatest(n_before_end - min_fixed, F.lit(0)),
        F.least(n_before_start, n_fixed - min_fixed),
    )
    item_span = build_anchored_span(
        F.lit(1), F.size("tokens") - width + 1, F.col("fixed")
    )
    extended_spans = F.when(
        n_fixed >= min_fixed, F.transform(offsets, extend_window)
    ).otherwise(F.array(item_span))
    window_span = F.array(build_span(position, position, position, mostly_slots))
    is_extendable = mostly_slots & (n_fixed >= MIN_FIXED_WORDS)
    return F.when(is_extendable, F.concat(window_span, extended_spans)).otherwise(
        window_span
    )


def _context_hash(start: Column) -> Column:
    """Hash either a window's words, or its span of ``keys`` and its offset within that span."""
    probe = F.col("probe")
    span_hash = F.xxhash64(
        F.slice("keys", start, probe["span"]), probe["offset"] - probe["lead"]
    )
    return F.when(probe["by_words"], F.xxhash64("words")).otherwise(span_hash)


def _group_probes_by_key(index: DataFrame) -> DataFrame:
    """Return each distinct window ``key`` in the index with the ``probes`` anchored on it."""
    anchors = index.select(F.col("anchor_key").alias("key"), "probe")
    keys = anchors.unionByName(index.select("key"), allowMissingColumns=True)
    return keys.groupBy("key").agg(F.collect_set("probe").alias("probes"))


def _resolve_probe_contexts(candidates: DataFrame) -> DataFrame:
    """Resolve each probe to its target window and compute that window's ``context`` in the document.

    Every window of a matching span is in the benchmark index and is therefore already a candidate,
    so the text does not need to be read again.
    """
    window = F.struct("position", "key", "words", "probes")
    doc_windows = candidates.groupBy("doc_id", "digest", "width").agg(
        F.sort_array(F.collect_set(window)).alias("windows")
    )
    probes = (
        doc_windows.withColumn("keys", F.col("windows.key"))
        .select("*", F.posexplode("windows.probes").alias("anchor", "probes"))
        .withColumn("probe", F.explode("probes"))
    )
    start = F.col("anchor") + F.col("probe.lead")
    n_steps = F.col("probe.span") - 1
    distance = (
        F.get("windows", start + n_steps)["position"]
        - F.get("windows", start)["position"]
    )
    return (
        probes.where(distance == n_steps)
        .withColumn("found", F.get("windows", F.col("anchor") + F.col("probe.offset")))
        .select("*", "found.key", "found.position", "found.words")
        .select(
            "doc_id",
            "key",
            _context_hash(start + 1).alias("context"),
            "position",
            "words",
        )
    )


def _find_covered_tokens(matches: DataFrame) -> DataFrame:
    """Return the item token positions in windows that match verbatim or with consistent slots.

    An alignment is the set of windows with the same offset between document and item, so its size
    is bounded by the item's. It is consistent if each item value always has the same replacement,
    and no two names or units share one. Windows that count as standalone matches are also checked
    separately, so that a table of unrelated values does not invalidate the sentences around it.
    """
    token_pairs = F.arrays_zip(
        F.split("kinds", " ").alias("kind"),
        F.split("item_words", " ").alias("old"),
        F.split("words", " ").alias("new"),
    )
    annotated = matches.withColumns(
        {
            "slots": F.filter(token_pairs, lambda pair: pair["kind"].startswith("<")),
            "verbatim": F.col("words") == F.col("item_words"),
            "shift": F.col("position") - F.col("item_position"),
        }
    ).withColumn("alone", F.expr("verbatim OR 2 * size(slots) <= width"))
    standalone_slots = F.when(F.col("alone"), F.col("slots"))
    alignments = annotated.groupBy("doc_id", "item_id", "item_tokens", "shift").agg(
        _slots_are_consistent(F.collect_set("slots")).alias("all_consistent"),
        _slots_are_consistent(F.collect_set(standalone_slots)).alias(
            "alone_consistent"
        ),
        F.collect_set(F.struct("item_position", "width", "verbatim", "alone")).alias(
            "windows"
        ),
    )
    windows = alignments.select("*", F.inline("windows"))
    token_positions = F.explode(
        F.expr("sequence(item_position, item_position + width - 1)")
    )
    valid_windows = windows.where(
        "verbatim OR all_consistent OR (alone AND alone_consistent)"
    )
    return valid_windows.withColumn("token", token_positions)


def _slots_are_consistent(slots_by_window: Column) -> Column:
    slots = F.array_distinct(F.flatten(slots_by_window))
    non_numeric_slots = F.filter(slots, lambda slot: slot["kind"] != "<number>")
    return _has_unique_values(slots, "old") & _has_unique_values(
        non_numeric_slots, "new"
    )


def _has_unique_values(slots: Column, field: str) -> Column:
    values = F.transform(slots, lambda slot: F.concat(slot["kind"], slot[field]))
    return F.size(F.array_distinct(values)) == F.size(slots)
