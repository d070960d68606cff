"""Log template mining that needs no prior knowledge of the log source.

Messages that differ only in words containing digits share a shape, which reduces the lines to a much
smaller set of shapes. Those words start as wildcards, and three rules then refine the result:

1. A word becomes a wildcard if several shapes differ only in that word.
2. A wildcard reverts to a literal if it has a constant value across many lines.
3. In a pattern that is still rare, words become wildcards if they are also rare or mostly appear as wildcard
   values elsewhere, provided that this merges the pattern with a frequent one or with several others.

Adjacent wildcards are collapsed, so lists of any length share one template. Mining uses only aggregations
and joins, so it is independent of line order. Each shape has the `sample` text of one of its lines and
its current `words`, where null represents a wildcard. Shapes with equal `words` share a `pattern`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    trim,
    when,
    xxhash64,
)

from tallyard.functions.binding import with_once
from tallyard.operators.logs import parse_logs
from tallyard.operators.skew import lookup, estimate_partition_count
from tallyard.plans.logs.records import LINE_KEY, deduplicate_lines
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder, stage
from tallyard.sources.tables import read_table

WILDCARD = "<*>"
MIN_VARIANTS = 4
MIN_LINES = 10

_WORD_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_IRREGULAR_WHITESPACE = r"\s{2,}+|[\t-\r]"
_COLLAPSED_WILDCARDS = "filter(words, (word, pos) -> pos = 0 OR coalesce(word, get(words, pos - 1)) IS NOT NULL)"
_TEMPLATE = f"array_join({_COLLAPSED_WILDCARDS}, ' ', '{WILDCARD}')"


def _initial_shapes(lines: DataFrame) -> DataFrame:
    samples = stage(
        lines.groupBy("shape").agg(
            count("*").alias("n_lines"), F.min("text").alias("sample")
        )
    )
    words = expr(
        "transform(split(sample, ' '), word -> IF(word RLIKE '[0-9]', NULL, word))"
    )
    return samples.repartition(estimate_partition_count(samples), "shape").withColumn(
        "words", words
    )


def _replace_words(
    shapes: DataFrame, evidence: DataFrame, on: str, new_word: str
) -> DataFrame:
    """Replace each `word` at `pos` with the SQL expression `new_word` in shapes that have a match in `evidence`."""
    updated_words = expr(
        f"IF(evidence IS NULL, words, transform(words, (word, pos) -> {new_word}))"
    )
    return (
        lookup(shapes, evidence, on).withColumn("words", updated_words).drop("evidence")
    )


def _contexts(shapes: DataFrame) -> DataFrame:
    """Explode shapes into `word`, `pos` and a `context` hash, dropping contexts that contain no literal word."""
    # XORing one word's hash out of the combined hash leaves a fingerprint of the surrounding words.
    hash_sum = "aggregate(transform(words, (word, pos) -> xxhash64(pos, word)), 0L, (a, b) -> a ^ b) AS hash_sum"
    return (
        shapes.selectExpr("*", hash_sum, "size(array_compact(words)) AS n_fixed")
        .selectExpr("*", "posexplode(words) AS (pos, word)")
        .filter("n_fixed > IF(word IS NULL, 0, 1)")
        .withColumn("context", expr("xxhash64(hash_sum ^ xxhash64(pos, word), pos)"))
    )


def _hash_halves(shapes: DataFrame) -> DataFrame:
    """Hash each half of `words` as a blocking key. Shapes that differ in one word match on the other half."""
    slice_exprs = (
        "slice(words, 1, INT(size(words) / 2))",
        "slice(words, INT(size(words) / 2) + 1, size(words))",
    )
    hashes = [
        xxhash64(size("words"), array_join(expr(slice_expr), " ", "\t"))
        for slice_expr in slice_exprs
    ]
    return shapes.select(
        "shape",
        lit(True).alias("is_new"),
        posexplode(array(*hashes)).alias("side", "half"),
    )


def _find_candidate_shapes(
    shapes: DataFrame, half_hashes: DataFrame, min_shapes: int
) -> DataFrame:
    """Return shapes whose blocking key is shared by `min_shapes` or more shapes, at least one of them new.

    No other shapes can share a new context.
    """
    buckets = half_hashes.groupBy("side", "half").agg(
        ((count("*") >= min_shapes) & bool_or("is_new")).alias("wanted")
    )
    return shapes.join(
        lookup(half_hashes, buckets.filter("wanted"), ["side", "half"], "left_semi"),
        "shape",
        "left_semi",
    )


def _generalize_varying_words(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Replace a word with a wildcard wherever shapes match on all other words, iterating until convergence.

    Each iteration materializes only the updated shapes, and the next considers only shapes that share a blocking
    key with them. A shape with no candidate match is never exploded into words, regardless of its length.
    """
    shapes = stage(shapes)
    half_hashes = stage(_hash_halves(shapes))
    while True:
        candidates = stage(
            _find_candidate_shapes(shapes, half_hashes, min(min_variants, 2))
        )
        contexts = _contexts(candidates).select("shape", "context", "pos", "word")
        varying_contexts = (
            contexts.groupBy("context")
            .agg(
                count_distinct("word").alias("n_variants"),
                bool_or(isnull("word")).alias("has_slot"),
            )
            .filter(f"n_variants >= IF(has_slot, 1, {min_variants:d})")
        )
        varying_words = lookup(
            contexts.filter("word IS NOT NULL"),
            varying_contexts,
            "context",
            "left_semi",
        )
        new_wildcards = varying_words.groupBy("shape").agg(
            collect_list("pos").alias("opened")
        )
        words = expr(
            "transform(words, (word, pos) -> IF(array_contains(opened, pos), NULL, word))"
        )
        updated_shapes = stage(
            candidates.join(new_wildcards, "shape")
            .withColumn("words", words)
            .drop("opened")
        )
        if updated_shapes.isEmpty():
            return shapes
        shapes = shapes.join(updated_shapes, "shape", "left_anti").unionByName(
            updated_shapes
        )
        unchanged_hashes = half_hashes.join(
            updated_shapes, "shape", "left_anti"
        ).withColumn("is_new", lit(False))
        half_hashes = unchanged_hashes.unionByName(_hash_halves(updated_shapes))


def _find_constant_wildcards(shapes: DataFrame, lines: DataFrame) -> DataFrame:
    """For each frequent pattern, find the wildcard positions with a constant value (equal min and max hash)."""
    positions_expr = "array_compact(transform(words, (word, pos) -> IF(word IS NULL, pos, NULL))) AS slots"
    frequent_shapes = stage(
        shapes.filter("NOT is_rare").selectExpr("shape", "pattern", positions_expr)
    ).filter("size(slots) > 0")
    return (
        lines.join(frequent_shapes, "shape")
        .selectExpr("pattern", "slots", "split(text, ' ') AS line_words")
        .selectExpr("pattern", "line_words", "explode(slots) AS pos")
        .selectExpr("pattern", "pos", "xxhash64(get(line_words, pos)) AS word_hash")
        .groupBy("pattern", "pos")
        .agg(expr("min(word_hash) = max(word_hash) AS is_steady"))
        .filter("is_steady")
        .groupBy("pattern")
        .agg(collect_list("pos").alias("evidence"))
    )


def _find_stable_words(shapes: DataFrame, min_lines: int) -> DataFrame:
    """For each rare shape, find the words that are frequent and mostly used as literals across all logs."""
    usage_expr = "map(true, array_compact(words), false, filter(split(sample, ' '), (word, pos) -> words[pos] IS NULL))"
    vocabulary = (
        shapes.selectExpr("n_lines", f"explode({usage_expr}) AS (is_fixed, used)")
        .selectExpr("n_lines", "is_fixed", "explode(array_distinct(used)) AS word")
        .groupBy("word")
        .agg(
            F.sum("n_lines").alias("n_uses"),
            expr("sum(IF(is_fixed, n_lines, 0)) AS n_fixed"),
        )
        .filter(f"n_fixed >= {min_lines:d} AND 2 * n_fixed > n_uses")
    )
    shape_words = shapes.filter("is_rare").selectExpr(
        "shape", "explode(array_distinct(words)) AS word"
    )
    return (
        lookup(shape_words, vocabulary, "word", "left_semi")
        .groupBy("shape")
        .agg(collect_list("word").alias("evidence"))
    )


def _generalize_rare_patterns(
    shapes: DataFrame, min_variants: int, min_lines: int
) -> DataFrame:
    """Reduce a rare pattern to its stable words if that merges it with a frequent pattern or enough rare ones."""
    stable_words = _find_stable_words(shapes, min_lines)
    generalized = (
        shapes.withColumn("strict_words", col("words"))
        .transform(
            _replace_words,
            stable_words,
            "shape",
            "IF(array_contains(evidence, word), word, NULL)",
        )
        .withColumn("outline", xxhash64(expr(_TEMPLATE)))
        .transform(stage)
    )
    should_merge = ~bool_and("is_rare") | (count_distinct("pattern") >= min_variants)
    merge_flags = generalized.groupBy("outline").agg(should_merge.alias("has_company"))
    return lookup(generalized, merge_flags, "outline").withColumn(
        "words", expr("IF(has_company, words, strict_words)")
    )


def normalize_lines(logs: DataFrame) -> DataFrame:
    """Return deduplicated lines with their whitespace-normalized message `text` and `shape` hash."""
    parsed = parse_logs(deduplicate_lines(logs), "line_text")
    text = trim(
        regexp_replace(
            coalesce("message", "line_text", lit("")), _IRREGULAR_WHITESPACE, " "
        )
    )
    shape = xxhash64(regexp_replace("text", _WORD_WITH_DIGIT, "0"))
    return parsed.select(*LINE_KEY, text.alias("text")).withColumn("shape", shape)


def mine_templates(
    lines: DataFrame, min_variants: int = MIN_VARIANTS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return the final `words`, `template` and `template_id` for each shape produced by `normalize_lines`.

    A word becomes a wildcard once it has `min_variants` distinct values in one context, so success and failure
    keep separate templates while table names are generalized. A pattern with fewer than `min_lines` lines is rare.
    """
    generalized = _generalize_varying_words(_initial_shapes(lines), min_variants)
    generalized = generalized.withColumn(
        "pattern", xxhash64(array_join("words", " ", "\t"))
    )
    rarity_flags = generalized.groupBy("pattern").agg(
        (F.sum("n_lines") < min_lines).alias("is_rare")
    )
    shapes = stage(lookup(generalized, rarity_flags, "pattern"))
    restore_constant_expr = "IF(array_contains(evidence, pos), sample[pos], word)"
    return (
        _generalize_rare_patterns(shapes, min_variants, min_lines)
        .transform(with_once, "sample", when(~col("is_rare"), split("sample", " ")))
        .transform(
            _replace_words,
            _find_constant_wildcards(shapes, lines),
            "pattern",
            restore_constant_expr,
        )
        .selectExpr("shape", "words", f"{_TEMPLATE} AS template")
        .withColumn("template_id", xxhash64("template"))
    )


def load_templates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `mine_templates` output saved by a previous `log_template_mining` run."""
    return spark.read.parquet(f"{output_dir}/shapes")


def log_template_mining(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    min_variants: int = MIN_VARIANTS,
    min_lines: int = MIN_LINES,
) -> DataFrame:
    """Mine message templates from the raw logs and assign a template to every line.

    Returns `lines`, with each line's template and wildcard values. Also writes line counts per template to
    `templates`, and the mined shape-to-template mapping to `shapes` for downstream jobs.
    """
    output_root = output_folder(spark, output_dir)
    normalized = stage(normalize_lines(read_table(spark, tables_dir, "task_logs")))
    templates = write_table(
        mine_templates(normalized, min_variants, min_lines), f"{output_root}/shapes"
    )
    # Replace every literal word with a tab, so each span between tabs is the value of one wildcard.
    masked_text_expr = r"array_join(zip_with(split(text, ' '), words, (value, word) -> IF(word IS NULL, value, '\t')), ' ')"
    wildcard_values = regexp_extract_all(
        expr(masked_text_expr), lit(r"\S++(?: \S++)*+"), 0
    ).alias("slot_values")
    assignments = normalized.join(templates, "shape").select(
        *LINE_KEY, "template_id", "template", wildcard_values
    )
    lines = write_table(assignments, f"{output_root}/lines")
    write_table(
        lines.groupBy("template_id", "template").agg(count("*").alias("n_lines")),
        f"{output_root}/templates",
    )
    return lines
