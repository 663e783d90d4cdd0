"""Template-based line deduplication across documents, using only DataFrame operations.

As in the Drain log parser (He, Zhu, Zheng and Lyu, 2017), a fixed-depth tree routes each line to a
leaf by its token count and leading tokens, and the lines in a leaf are generalised into templates.
Here, masking the tokens that are rare in the leaf gives each line a pattern, and patterns that
differ in few enough positions are merged into a template. Neither step depends on row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lit,
    md5,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from threadlake.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    salted_join_by_count,
    join_documents,
    select_keyed_texts,
    materialize_and_clean_shuffle,
    unique_column_name,
    with_document_results,
)
from threadlake.operators.joins import lookup

WILDCARD = "<*>"

_ODD_SPACE = r"\s{2,}|[\t\x0B\f\r]"
_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_TOKEN_WITHOUT_DIGIT = r"(?<![^ ])[^ 0-9]++(?![^ ])"


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings. A template is recurring if it occurs in at least `min_documents`.

    Tokens containing a digit are always variable, unless the line has no other tokens. In addition,
    up to `max_field_percent` of a line's tokens may vary, excluding the first `leading_tokens`.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    max_field_percent: int = 30

    def __post_init__(self) -> None:
        if self.min_documents < 2 or not 0 <= self.max_field_percent < 100:
            raise ValueError(
                "min_documents must be over 1, and max_field_percent from 0 to 99"
            )

    def fields(self, tokens: str) -> Column:
        """Return the maximum number of variable tokens allowed in a line."""
        return floor(size(tokens).cast("long") * self.max_field_percent / 100).cast(
            "int"
        )

    def leaf(self, tokens: str) -> Column:
        """Return the line's leaf key, a hash of its token count and leading tokens."""
        return xxhash64(size(tokens), F.slice(tokens, 1, self.leading_tokens))

    def segments(self, tokens: str) -> Column:
        """Split the non-leading tokens into segments and return the hash of each.

        There is one more segment than allowed variable tokens, so at least one segment is constant.
        """
        num_segments = self.fields(tokens) + 1
        tail_length = greatest(size(tokens) - self.leading_tokens, lit(0)).cast("long")

        def hash_segment(index: Column) -> Column:
            start, end = (
                (tail_length * (index + offset) / num_segments).cast("int")
                for offset in (0, 1)
            )
            segment_tokens = F.slice(
                tokens, start + self.leading_tokens + 1, end - start
            )
            return xxhash64(self.leaf(tokens), index, segment_tokens)

        return transform(sequence(lit(0), num_segments - 1), hash_segment)


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines matching recurring templates from `text`; add `n_lines` and `n_dropped_lines`.

    With `keep_first`, each template's first line in the document with the smallest id is kept, so
    heavily duplicated text is not lost entirely. Blank lines are always kept, retained lines keep
    their original whitespace, and a document with every line removed becomes an empty string. Null
    text stays null and, like empty text, has zero lines. Null ids sort last. Rows with the same id
    and text count as one document and get the same result. Empty input yields empty output, and
    existing columns with the same names as the added ones are overwritten.
    """
    lines, templates = _mine_templates(select_keyed_texts(docs, doc_id, text), tree)
    members = templates.select(md5("template").alias("template"), inline("members"))
    dropped_lines = salted_join_by_count(
        lines,
        materialize_and_clean_shuffle(members.select("variant", "count").distinct()),
        "variant",
    )
    if keep_first:
        first_lines = members.groupBy("template").agg(F.min("first").alias("first"))
        first_lines = materialize_and_clean_shuffle(
            first_lines.select("first.*").distinct()
        )
        dropped_lines = lookup(
            dropped_lines,
            first_lines,
            [*DOC_KEY_COLUMNS, "number"],
            "left_anti",
            keys_from=lines,
        )
    dropped_by_doc = materialize_and_clean_shuffle(
        dropped_lines.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set("number").alias("numbers")
        )
    )

    lines_col = unique_column_name(docs, "lines")
    dropped_col = unique_column_name(docs, "gone")
    annotated_docs = with_document_results(
        docs,
        document_key(doc_id, text),
        dropped_by_doc,
        lambda result: {lines_col: split(text, "\n"), dropped_col: result["numbers"]},
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get(lines_col, index)), "\n"
    )
    output_columns = {
        text: when(isnull(dropped_col), col(text)).otherwise(cleaned_text),
        "n_lines": when(col(text) != "", size(lines_col)).otherwise(0).cast("long"),
        "n_dropped_lines": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    return annotated_docs.withColumns(output_columns).drop(lines_col, dropped_col)


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (template, documents, lines) for each template `drop_template_lines` would remove.

    Intended for review. Templates can overlap, and a line counts towards every template it was
    merged into.
    """
    lines, templates = _mine_templates(select_keyed_texts(docs, doc_id, text), tree)
    keyed_templates = templates.withColumn("name", md5("template"))
    members = materialize_and_clean_shuffle(
        keyed_templates.select(
            "name", explode("members.variant").alias("variant")
        ).distinct()
    )
    aggregations = count_distinct(*DOC_KEY_COLUMNS).alias("documents"), F.count(
        "*"
    ).alias("lines")
    template_counts = (
        lookup(lines, members, "variant", "inner").groupBy("name").agg(*aggregations)
    )
    return (
        keyed_templates.select("name", "template")
        .distinct()
        .join(template_counts, "name")
        .drop("name")
    )


def _mine_templates(
    texts: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines with their `variant` (pattern hash), and the recurring templates."""
    lines = _find_candidate_lines(texts, tree)
    line_count = F.count("*").alias("count")
    doc_count = count_distinct(*DOC_KEY_COLUMNS).alias("documents")
    distinct_lines = lines.select("shape", "line").dropDuplicates(["shape"])
    shapes = materialize_and_clean_shuffle(
        lines.groupBy("shape").agg(line_count, doc_count).join(distinct_lines, "shape")
    )
    shapes = materialize_and_clean_shuffle(
        _derive_patterns(shapes, tree).withColumn("variant", unhex(md5("pattern")))
    )
    lines = salted_join_by_count(
        lines, shapes.select("shape", "variant", "count"), "shape"
    )
    lines = materialize_and_clean_shuffle(
        lines.select(*DOC_KEY_COLUMNS, "number", "variant")
    )
    return lines, _merge_into_templates(_aggregate_patterns(lines, shapes, tree), tree)


def _mask_numeric_tokens(lines: DataFrame) -> DataFrame:
    """Normalise whitespace in `line` and mask tokens containing a digit, unless all of them do."""
    normalized = lines.withColumn("line", trim(regexp_replace("line", _ODD_SPACE, " ")))
    has_mixed_tokens = col("line").rlike("[0-9]") & col("line").rlike(
        _TOKEN_WITHOUT_DIGIT
    )
    masked = when(has_mixed_tokens, regexp_replace("line", _TOKEN_WITH_DIGIT, WILDCARD))
    return normalized.withColumn("line", masked.otherwise(col("line")))


def _find_candidate_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return masked lines that have a frequent segment in their leaf, with their `shape` (hash).

    Most leaves have too few lines, so they are pruned first at the cost of one hash per line.
    """
    lines = texts.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    tokenized = _mask_numeric_tokens(lines.filter(col("line").rlike(r"\S")))
    tokenized = tokenized.withColumn("tokens", split("line", " "))
    leaves = materialize_and_clean_shuffle(
        tokenized.select(*DOC_KEY_COLUMNS, "number", tree.leaf("tokens").alias("leaf"))
    )
    candidate_keys = _filter_frequent_keys(leaves, "leaf", tree)
    candidate_keys = materialize_and_clean_shuffle(
        candidate_keys.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set("number").alias("numbers")
        )
    )
    candidate_docs = join_documents(texts, candidate_keys).withColumn(
        "lines", split("text", "\n")
    )
    candidates = candidate_docs.withColumn("number", explode("numbers"))
    candidates = _mask_numeric_tokens(
        candidates.select(
            *DOC_KEY_COLUMNS, "number", get("lines", "number").alias("line")
        )
    )
    candidates = materialize_and_clean_shuffle(
        candidates.withColumn("shape", unhex(md5("line")))
    )

    segments = candidates.withColumn("tokens", split("line", " "))
    segments = segments.select(
        "shape", explode(tree.segments("tokens")).alias("segment")
    )
    shapes = materialize_and_clean_shuffle(
        _filter_frequent_keys(materialize_and_clean_shuffle(segments), "segment", tree)
        .select("shape")
        .distinct()
    )
    return materialize_and_clean_shuffle(
        lookup(candidates, shapes, "shape", "left_semi")
    )


def _filter_frequent_keys(lines: DataFrame, key: str, tree: TemplateTree) -> DataFrame:
    """Keep lines whose `key` occurs at least `min_documents` times, as a recurring template must."""
    frequent_keys = materialize_and_clean_shuffle(
        lines.groupBy(key).count().filter(col("count") >= tree.min_documents)
    )
    return salted_join_by_count(lines, frequent_keys, key, "left_semi")


def _derive_patterns(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Derive each distinct line's `pattern` by replacing its variable tokens with wildcards.

    A token's support is the sum of the document counts of the lines in the leaf that have it at the
    same position. If a line may have k variable tokens, `usual` is the support of its (k+1)-th
    rarest token. Tokens with less than half that support are variable, and `fields` lists their
    positions.
    """
    tokenized = shapes.withColumn("tokens", split("line", " "))
    tokens = tokenized.withColumn("leaf", tree.leaf("tokens")).select(
        "shape", "documents", "leaf", posexplode("tokens").alias("place", "token")
    )
    token_key = xxhash64("leaf", "place", "token").alias("field")
    tokens = tokens.select("shape", "documents", "place", token_key)
    aggregations = F.sum("documents").alias("support"), F.count("*").alias("count")
    token_support = salted_join_by_count(
        tokens,
        materialize_and_clean_shuffle(tokens.groupBy("field").agg(*aggregations)),
        "field",
    )
    support_by_position = sort_array(collect_list(struct("place", "support")))[
        "support"
    ]
    tokenized = tokenized.join(
        token_support.groupBy("shape").agg(support_by_position.alias("supports")),
        "shape",
    )

    tokenized = tokenized.withColumn(
        "usual", get(sort_array("supports"), tree.fields("tokens"))
    )
    baselines = array_repeat("usual", size("tokens"))
    variable_flags = zip_with(
        "supports", baselines, lambda support, baseline: 2 * support < baseline
    )
    pattern = zip_with(
        "tokens",
        variable_flags,
        lambda token, is_variable: when(is_variable, WILDCARD).otherwise(token),
    )
    pattern = array_join(pattern, " ").alias("pattern")
    fields = _true_indices(variable_flags).alias("fields")
    return tokenized.select("shape", "count", "usual", pattern, fields)


def _true_indices(flags: Column) -> Column:
    return array_compact(transform(flags, lambda flag, index: when(flag, index)))


def _top_n_per_key(
    df: DataFrame, key: str, count: int, *order_by: Column | str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count).drop("rank")


def _aggregate_patterns(
    lines: DataFrame, shapes: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Aggregate by pattern, keeping patterns with enough support to join a recurring template.

    `first` is the pattern's first occurrence; `holders` lists up to `min_documents` documents that
    contain it.
    """
    min_documents = tree.min_documents
    pattern_docs = lines.groupBy("variant", *DOC_KEY_COLUMNS).agg(
        F.min("number").alias("number")
    )
    doc_keys = collect_list(struct(*DOC_KEY_COLUMNS)).alias("holders")
    first_line = F.min(struct(*DOC_KEY_COLUMNS, "number")).alias("first")
    pattern_docs = (
        _top_n_per_key(pattern_docs, "variant", min_documents, *DOC_KEY_COLUMNS)
        .groupBy("variant")
        .agg(doc_keys, first_line)
    )
    patterns = shapes.groupBy("variant", "pattern").agg(
        array_distinct(flatten(collect_set("fields"))).alias("fields"),
        F.max("usual").alias("usual"),
        F.sum("count").alias("count"),
    )
    has_min_support = greatest("usual", size("holders")) >= min_documents
    return materialize_and_clean_shuffle(
        patterns.join(pattern_docs, "variant").filter(has_min_support).drop("usual")
    )


def _merge_into_templates(patterns: DataFrame, tree: TemplateTree) -> DataFrame:
    """Merge patterns that share a segment and return the recurring templates.

    The first pass pairs each pattern with itself and the most frequent patterns in each of its
    segments, which resolves large near-duplicate clusters without an all-pairs comparison. The
    second pairs each pattern not yet in a recurring template with all patterns sharing a segment.
    """
    tokenized = patterns.withColumns(
        {"tokens": split("pattern", " "), "held": size("holders")}
    )
    segment = explode(tree.segments("tokens")).alias("segment")
    segments = materialize_and_clean_shuffle(
        tokenized.select("variant", "held", "first", segment)
    )
    top_patterns = materialize_and_clean_shuffle(
        _top_n_per_key(segments, "segment", tree.min_documents, desc("held"), "first")
    )

    seeds = segments.select(col("variant").alias("seed"), "segment")
    pass_results = []
    for candidates in (top_patterns, segments):
        pairs = lookup(
            seeds, candidates.select("segment", "variant"), "segment", "inner"
        )
        pairs = pairs.select("seed", "variant").union(seeds.select("seed", "seed"))
        pass_results.append(
            _merge(materialize_and_clean_shuffle(pairs.distinct()), patterns, tree)
        )
        merged_seeds = (
            pass_results[-1].select(explode("members.variant").alias("seed")).distinct()
        )
        seeds = seeds.join(merged_seeds, "seed", "left_anti")
    return pass_results[0].union(pass_results[1])


def _merge(pairs: DataFrame, patterns: DataFrame, tree: TemplateTree) -> DataFrame:
    """Build a `template` and its `members` from each `seed` in `pairs`, keeping those that recur.

    Candidates are merged greedily as long as the members' combined variable positions stay within
    `max_field_percent`. Those that recur on their own go first, then by increasing distance.
    """
    seeds = patterns.select("variant", "pattern", "fields").toDF(
        "seed", "own", "own_fields"
    )
    candidates = lookup(pairs, seeds, "seed", "inner")
    candidates = lookup(candidates, patterns, "variant", "inner", keys_from=pairs)
    candidates = candidates.withColumn("tokens", split("own", " "))
    mismatches = zip_with(
        "tokens", split("pattern", " "), lambda left, right: left != right
    )
    variable_positions = array_union(
        concat("own_fields", "fields"), _true_indices(mismatches)
    )
    is_mergeable = (size("places") <= tree.fields("tokens")) | (
        col("seed") == col("variant")
    )
    candidates = candidates.withColumn("places", variable_positions).filter(
        is_mergeable
    )
    neighbor_struct = struct(
        (size("holders") < tree.min_documents).alias("rare"),
        size("places").alias("distance"),
        (-size("holders")).alias("scarcity"),
        struct("first", "variant", "count").alias("member"),
        "places",
        "holders",
    )
    neighbors = candidates.groupBy("seed").agg(
        sort_array(collect_list(neighbor_struct)).alias("near")
    )
    clusters = seeds.join(neighbors, "seed").withColumn("tokens", split("own", " "))

    def merge_positions(acc: Column, neighbor: Column) -> Column:
        merged = array_union(acc, neighbor["places"])
        return when(size(merged) <= tree.fields("tokens"), merged).otherwise(acc)

    def is_covered(neighbor: Column) -> Column:
        return size(array_except(neighbor["places"], "varying")) == 0

    def merge_doc_keys(acc: Column, doc_keys: Column) -> Column:
        return F.slice(array_union(acc, doc_keys), 1, tree.min_documents)

    def mask_variable_token(token: Column, position: Column) -> Column:
        return when(array_contains("varying", position), WILDCARD).otherwise(token)

    clusters = clusters.withColumn(
        "varying", aggregate("near", "own_fields", merge_positions)
    )
    clusters = clusters.withColumn("near", F.filter("near", is_covered))
    templates = clusters.select(
        array_join(transform("tokens", mask_variable_token), " ").alias("template"),
        col("near.member").alias("members"),
        size(aggregate("near.holders", get("near.holders", 0), merge_doc_keys)).alias(
            "held"
        ),
    )
    # Materialize before filtering, or pushdown would inline the merge expression at every use.
    return (
        materialize_and_clean_shuffle(templates)
        .filter(col("held") >= tree.min_documents)
        .drop("held")
    )
