"""Exact and near-duplicate line removal by edit distance, implemented purely in Spark SQL.

Two lines within k edits become equal after deleting at most k characters from each. Each line
emits these *deletion variants* as hashed join keys, and the resulting candidate pairs are verified
by edit distance (Bocek et al., 2007).

A line has as many variants as characters, and nearly all of them have no match. Variants are
therefore grouped into *families*. A family fixes the blocks of the line that contain the edits,
and its key hashes the remaining blocks, which all its variants share. A family whose key occurs in
no other line cannot contain a match and is pruned before expansion. Families are refined
recursively until the editable substring (`piece`) is short, so hashing a variant is cheap
regardless of line length.
"""

from itertools import combinations, combinations_with_replacement
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.arrays import prevent_inlining
from labor_signals.llm.documents import (
    DOC_KEY,
    eager_shuffle_cleanup,
    unpack_doc,
    version,
    join_doc_results,
)
from labor_signals.llm.texts import WORD_PATTERN
from labor_signals.operators.joins import join_lookup
from labor_signals.storage.folders import MaterializedRows, materialize

MAX_EDITS = 1

# A family is expanded into variants once they have at most this many editable characters.
_PIECE_CHARS = 24
_LINE_KEY = [*DOC_KEY, "number"]


def remove_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove the lines found by `find_repeated_lines`, and add `n_lines` and `n_removed`.

    All rows and columns are preserved; existing count columns are overwritten. Null text stays
    null and counts as zero lines. Text whose lines are all removed becomes an empty string.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        duplicates_by_doc = find_repeated_lines(docs, max_edits).groupBy(*DOC_KEY)
        removed = materialize(
            duplicates_by_doc.agg(F.collect_set("number").alias("removed")),
            "removed-lines",
        )
    split_text = prevent_inlining(F.split("doc.text", "\n"))
    joined = join_doc_results(docs, removed).withColumn("lines", split_text)
    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), "removed"
    )
    deduped_text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    return unpack_doc(
        joined,
        text=F.when(F.isnull("removed"), F.col("doc.text")).otherwise(deduped_text),
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        n_removed=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    )


def find_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return `doc_id`, `version` and zero-based `number` of each duplicate of an earlier line.

    Lines are split on line feeds and ordered by document id and line number. A line is a duplicate
    if its Levenshtein distance to an earlier line is at most `max_edits` (0 to 2). Matching runs
    against the original input, so the earlier line may itself be a duplicate, and lines are never
    truncated. Blank lines, null texts and rows with a null id are ignored. Rows with the same id
    tie in the ordering, so duplicate rows have the same lines removed. Empty input returns no rows.

    With one edit, the cost is linear in the text size. With two, it is quadratic in the length of
    each line that has a near match, so that setting is best suited to short lines.
    """
    if not 0 <= max_edits <= 2:
        raise ValueError("max_edits must be from 0 to 2")
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", version(), "text")
    lines = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = _initial_families(lines.filter(F.col("line").rlike(WORD_PATTERN)))
    cuts = F.filter(_enumerate_cuts(max_edits), _is_valid_cut)
    families = F.transform(cuts, lambda cut: _family_key(cut, max_edits)).alias(
        "families"
    )
    line_hashes = lines.select(
        *_LINE_KEY, F.unhex(F.md5("piece")).alias("digest"), families
    )
    exact_duplicates, first_occurrences = _split_exact_duplicates(
        materialize(line_hashes, "line-keys").read()
    )
    if max_edits == 0:
        return exact_duplicates

    line_families = first_occurrences.select(
        *_LINE_KEY, F.explode("families").alias("family")
    )
    shared_families = _find_shared_families(line_families)
    candidate_lines = _fetch_lines(
        texts, _semi_join_families(line_families, shared_families)
    )
    pairs = _find_candidate_pairs(
        _deletion_variants(candidate_lines, shared_families, max_edits)
    )
    return exact_duplicates.union(_verified(pairs, candidate_lines, max_edits))


def _split_exact_duplicates(line_hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the keys of exact duplicates, and the first-occurrence rows for fuzzy matching."""
    # Pack the position into one number to allow hash aggregation; a struct would need a sort.
    position = F.col("doc_id").cast("decimal(20,0)") * 2**31 + F.col("number")
    digest_stats = line_hashes.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(
        digest_stats.filter("copies > 1").drop("copies"), "repeated-lines"
    )
    joined = join_lookup(
        line_hashes, duplicate_digests, "digest", spread_by="doc_id", how="left"
    )
    is_duplicate = F.col("first").isNotNull() & (position > F.col("first"))
    return joined.filter(is_duplicate).select(*_LINE_KEY), joined.filter(~is_duplicate)


def _find_shared_families(families: DataFrame) -> MaterializedRows:
    counts = families.groupBy("family").count()
    return materialize(counts.filter("count > 1").select("family"), "shared-families")


def _semi_join_families(
    families: DataFrame, shared_families: MaterializedRows
) -> DataFrame:
    return join_lookup(
        families, shared_families, "family", spread_by="doc_id", how="left_semi"
    )


def _drop_singleton_families(families: DataFrame) -> DataFrame:
    families = materialize(families, "families").read()
    return _semi_join_families(families, _find_shared_families(families))


def _fetch_lines(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    line_numbers = materialize(
        line_keys.groupBy(*DOC_KEY).agg(F.collect_set("number").alias("at")), "places"
    )
    df = texts.join(line_numbers.join_side(), DOC_KEY).withColumn(
        "lines", F.split("text", "\n")
    )
    df = df.withColumn("number", F.explode("at"))
    return materialize(
        df.select(*_LINE_KEY, F.get("lines", "number").alias("line")), "lines"
    ).read()


def _initial_families(lines: DataFrame) -> DataFrame:
    """Create one root family per line, in which the entire line is editable."""
    initial_hash = F.lit(0).cast("long")
    return lines.select(
        *_LINE_KEY,
        F.col("line").alias("piece"),
        F.length("line").alias("length"),
        initial_hash.alias("family"),
        initial_hash.alias("deleted_at"),
    )


def _enumerate_cuts(max_edits: int) -> Column:
    """Enumerate the ways to refine a family by splitting it into `max_edits + 2` equal blocks.

    Each cut records which blocks remain editable (`open`), the total number of `deletions`, and
    the number `before` each block boundary. Cuts that leave every block editable apply to pieces
    that are already short enough.
    """
    blocks = range(max_edits + 2)
    cuts = {}
    for deletions in range(max_edits + 1):
        choices = [(blocks, [0] * deletions)]
        for editable in combinations(blocks, max_edits):
            choices += [
                (editable, edited)
                for edited in combinations_with_replacement(editable, deletions)
            ]
        for editable, edited in choices:
            deletions_before = tuple(
                sum(i < boundary for i in edited) for boundary in range(len(blocks) + 1)
            )
            editable_mask = tuple(block in editable for block in blocks)
            # Cuts that differ only within a run of editable blocks produce the same family.
            fixed_blocks = tuple(
                (block, deletions_before[block])
                for block in blocks
                if block not in editable
            )
            cuts[deletions, fixed_blocks] = (
                f"struct({deletions} AS deletions, array{deletions_before} AS before,"
                f" array{editable_mask} AS open, {bool(fixed_blocks)} AS narrows)"
            )
    return F.expr(f"array({', '.join(cuts.values())})")


def _is_valid_cut(cut: Column) -> Column:
    variant_length = F.col("length") - cut["deletions"]
    return (variant_length >= 0) & (cut["narrows"] == (variant_length > _PIECE_CHARS))


def _split_into_blocks(cut: Column, max_edits: int) -> list[tuple[Column, Column]]:
    """Return an (is editable, text before deletions) pair for each block of the piece."""
    num_blocks = max_edits + 2
    variant_length = (F.col("length") - cut["deletions"]).cast("long")
    bounds = [
        (variant_length * i / num_blocks).cast("int") + cut["before"][i]
        for i in range(num_blocks + 1)
    ]
    return [
        (cut["open"][i], F.substring("piece", bounds[i] + 1, bounds[i + 1] - bounds[i]))
        for i in range(num_blocks)
    ]


def _family_key(cut: Column, max_edits: int) -> Column:
    fixed_blocks = [
        F.when(~is_editable, text)
        for is_editable, text in _split_into_blocks(cut, max_edits)
    ]
    return F.xxhash64(
        "family", F.col("length") - cut["deletions"], cut["open"], *fixed_blocks
    )


def _refine_families(families: DataFrame, max_edits: int) -> DataFrame:
    cut = F.col("cut")
    df = families.withColumn("cut", F.explode(_enumerate_cuts(max_edits)))
    df = df.filter((cut["deletions"] == F.col("deletions")) & _is_valid_cut(cut))
    editable_blocks = [
        F.when(is_editable, text)
        for is_editable, text in _split_into_blocks(cut, max_edits)
    ]
    refined = df.select(
        *_LINE_KEY,
        "deletions",
        F.concat_ws("", *editable_blocks).alias("piece"),
        _family_key(cut, max_edits).alias("family"),
        F.xxhash64("deleted_at", cut["before"]).alias("deleted_at"),
    )
    return refined.withColumn("length", F.length("piece"))


def _deletion_variants(
    lines: DataFrame, shared_families: MaterializedRows, max_edits: int
) -> DataFrame:
    """Generate each hashed `variant` that may match, and its deletion-position hash `deleted_at`."""
    deletions = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    families = _refine_families(
        _initial_families(lines).withColumn("deletions", deletions), max_edits
    )
    families = _semi_join_families(families, shared_families)
    # With one edit, refinement yields disjoint pieces. With two, it would emit duplicate variants.
    if max_edits == 1:
        max_length = lines.agg(F.max(F.length("line"))).first()[0] or 0
        while (max_length := ceil(max_length / (max_edits + 2))) > _PIECE_CHARS:
            families = _refine_families(families, max_edits)

    df = _drop_singleton_families(families).withColumn("at", F.lit(1))
    piece = F.col("piece")
    pos = F.col("at")
    for step in range(max_edits):
        # Delete from left to right, leaving room for the remaining deletions. If none remain,
        # use a single position past the end of the string, which is a no-op.
        remaining = F.col("deletions") - step
        last_pos = F.length(piece) - F.greatest(remaining, F.lit(0)) + 1
        first_pos = F.when(remaining > 0, pos).otherwise(last_pos)
        df = df.withColumn("at", F.explode(F.sequence(first_pos, last_pos)))
        df = df.withColumn("piece", F.overlay(piece, F.lit(""), pos, 1))
        df = df.withColumn("deleted_at", F.xxhash64("deleted_at", pos))
    return df.select(
        F.struct("doc_id", "number", "version").alias("place"),
        F.xxhash64("family", piece).alias("variant"),
        "deleted_at",
    )


def _find_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Pair each line key (`place`) with the keys of `earlier` lines that share a variant.

    Lines that produce a variant by deleting the same positions differ only at those positions.
    They are interchangeable as matches for that variant, so only the earliest is joined.
    """
    earliest = variants.groupBy("variant", "deleted_at").agg(
        F.min("place").alias("earlier")
    )
    # Force a sort-merge join: the planner estimates the variants' size from their families and
    # would broadcast them.
    matches = variants.select("variant", "place").join(
        earliest.hint("merge"), "variant"
    )
    is_earlier = "(earlier.doc_id, earlier.number) < (place.doc_id, place.number)"
    return matches.filter(is_earlier).select("place", "earlier").distinct()


def _verified(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of lines that are within `max_edits` of an earlier candidate."""
    lines = lines.select(F.struct("doc_id", "number", "version").alias("place"), "line")
    df = pairs.join(lines, "place").join(lines.toDF("earlier", "other"), "earlier")
    # Levenshtein takes quadratic time, so strip the common prefix and suffix first.
    for _ in ("start", "end"):
        df = df.withColumn("same", _common_prefix_length(F.col("line"), F.col("other")))
        remainders = {
            name: F.reverse(F.substr(name, F.col("same") + 1))
            for name in ("line", "other")
        }
        df = df.withColumns(remainders)
    # Use an aggregate: a filter would be pushed down into the join with every step inlined.
    is_match = F.bool_or(F.levenshtein("line", "other", max_edits) >= 0).alias("close")
    return (
        df.groupBy("place")
        .agg(is_match)
        .filter("close")
        .select("place.*")
        .select(*_LINE_KEY)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Compute the length of the common prefix of two strings by binary search."""
    min_length = F.least(F.length(left), F.length(right))

    def extend_prefix(acc: Column, bit: Column) -> Column:
        candidate_length = F.least(acc + F.pow(2, bit).cast("int"), min_length)
        return F.when(
            F.startswith(left, F.left(right, candidate_length)), candidate_length
        ).otherwise(acc)

    bits = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(bits, F.lit(0), extend_prefix)
