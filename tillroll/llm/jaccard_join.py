"""Cluster documents into connected components by exact Jaccard similarity of word shingles.

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Bucket the representatives by PartEnum signature. Every similar pair shares a bucket.
3. Compare bucket members with their leader and its other followers. This resolves large clusters
   of near duplicates at linear cost. If large unresolved buckets remain, prune the documents with
   too many unique shingles to match anything, and repeat the step.
4. In buckets that still contain multiple components, compare all cross-component pairs, so no link
   that could change a component is missed.

Comparisons run in bounded-size tiles, each of which emits only the links that merge components.
No bucket is collected into a single task, and the pairs in a cluster are never materialized. Joins
on potentially skewed keys have a materialized table on the other side, so that adaptive query
execution (AQE) can split the skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.arrays import (
    mix64,
    occurrence_numbers,
    offsets_to_row_indices,
    row_sums,
)
from tillroll.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    filter_by_ids,
    exclude_ids,
)
from tillroll.llm.partenum import BANDS, PartEnum, min_shared_signatures, shingle_sets
from tillroll.llm.tasks import apply_text_udf, iter_text_slices
from tillroll.operators.components import collapse_to_stars
from tillroll.scratch import ScratchSpace, materialize_to_storage

# Target block size in shingles. Each document adds a fixed overhead to its shingle count.
BLOCK_WEIGHT = 2**16
_DOCUMENT_WEIGHT = 128
# Repeat the leader pass while a bucket has more members than this outside its largest component.
MAX_OUTSIDERS = 2048


def find_similarity_components(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id).

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``. Shingles are compared by 64-bit hash. A text that is null or has no words
    has no links, and one with fewer than ``width`` words is a single shingle. Rows are deduplicated
    by ``doc_id``, keeping the greatest text. A row with a null id has no links and a null
    component. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_components(
        deduplicate_by_id(select_id_and_text(docs)), percent, width
    )


def count_similarity_links(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return the ``find_similarity_components`` output plus each document's degree, ``n_links``.

    All candidate pairs are compared, even within a component, so runtime is quadratic in the size
    of a cluster of distinct near duplicates. The work is distributed over tiles, which emit counts
    rather than pairs. Identical shingle sets are compared once. Unlinked documents get 0.
    """
    return _compute_components(
        deduplicate_by_id(select_id_and_text(docs)), percent, width, count_links=True
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows with a null id."""
    docs = deduplicate_by_id(docs)
    components = _compute_components(select_id_and_text(docs), percent, width)
    return exclude_ids(docs, components.filter(col("doc_id") != col("component_id")))


def _compute_components(
    docs: DataFrame, percent: int, width: int, count_links: bool = False
) -> DataFrame:
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "the similarity must be 1 to 100 percent and a shingle at least one word"
        )
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sets = _with_representatives(docs, width, scratch)
        distinct_docs = exclude_ids(
            docs, doc_sets.filter(col("doc_id") != col("representative"))
        )
        signatures = _find_shared_signatures(
            distinct_docs.dropna(subset="doc_id"), PartEnum(percent), width
        )
        linker = _ComponentLinker(
            docs, doc_sets, _buckets(signatures, scratch), percent, width, scratch
        )
        labels = linker.components().withColumnRenamed("doc_id", "representative")
        component_id = coalesce("label", "representative").alias("component_id")
        result, columns = doc_sets.join(labels, "representative", "left"), [
            component_id
        ]
        if count_links:
            representative_ids = (
                doc_sets.dropna(subset="representative")
                .select("representative")
                .toDF("doc_id")
            )
            copy_counts = scratch.keep(
                representative_ids.groupBy("doc_id").agg(count("*").alias("copies"))
            )
            link_counts = linker.link_counts(copy_counts).withColumnRenamed(
                "doc_id", "representative"
            )
            result = result.join(link_counts, "representative", "left")
            columns.append(zeroifnull("n_links").alias("n_links"))
        return materialize_to_storage(result.select("doc_id", "n_shingles", *columns))


def _with_representatives(
    docs: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``representative``.

    The representative is the smallest id with the same shingle set. A document with an empty set
    represents itself.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        shingles = shingle_sets(texts, width)
        return {
            "n_shingles": shingles.counts,
            "low": row_sums(shingles.values, shingles.bounds).view(np.int64),
            "high": row_sums(mix64(shingles.values), shingles.bounds).view(np.int64),
        }

    fingerprint_cols = ["n_shingles", "low", "high"]
    fingerprint_struct = apply_text_udf(
        compute_fingerprints, "n_shingles long, low long, high long"
    ).alias("set")
    fingerprints = scratch.keep(
        docs.select("doc_id", fingerprint_struct).select("doc_id", "set.*")
    )
    duplicate_sets = scratch.keep(
        fingerprints.filter(col("n_shingles") > 0)
        .groupBy(*fingerprint_cols)
        .agg(F.min("doc_id").alias("first"), count("doc_id").alias("copies"))
        .filter(col("copies") > 1)
    )
    representative = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
    return scratch.keep(
        fingerprints.join(duplicate_sets, fingerprint_cols, "left").select(
            "doc_id", "n_shingles", representative.alias("representative")
        )
    )


def _find_shared_signatures(docs: DataFrame, scheme: PartEnum, width: int) -> DataFrame:
    """Return ``(signature, doc_id)`` rows for signatures shared by multiple documents.

    Two occurrences per batch are enough to detect a shared signature. The rest are salted by task
    (the ``lane`` column), so that a boilerplate signature does not skew one partition.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_salt = np.int32(TaskContext.get().partitionId() + 1)
        for batch in batches:
            chunks = []
            for rows in iter_text_slices([batch]):
                row_indices, signatures = scheme.signatures(
                    shingle_sets(rows["text"], width)
                )
                chunks.append((rows["doc_id"].to_numpy()[row_indices], signatures))
            doc_ids, signatures = map(np.concatenate, zip(*chunks, strict=True))
            salts = task_salt * (occurrence_numbers(signatures) >= 2)
            signature_table = pa.table(
                {"signature": signatures, "doc_id": doc_ids, "lane": salts}
            )
            yield from signature_table.to_batches(2**18)

    doc_count = count("*").over(Window.partitionBy("signature", "lane"))
    return (
        docs.mapInArrow(compute_signatures, "signature long, doc_id long, lane int")
        .withColumn("holders", doc_count)
        .filter((col("holders") > 1) | (col("lane") > 0))
        .select("signature", "doc_id")
    )


def _buckets(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Apply prefix filtering by dropping each document's most frequent signatures in each band.

    One fewer is dropped than a similar pair is guaranteed to share, so the pair still matches on
    its rarest shared signature, while documents that only share boilerplate do not.
    """
    signatures = scratch.keep(signatures)
    doc_counts = scratch.keep(
        signatures.groupBy("signature").agg(count("*").alias("holders"))
    )
    band = pmod("signature", lit(BANDS)).cast("int")
    frequency_window = Window.partitionBy("doc_id", band).orderBy(
        desc("holders"), "signature"
    )
    min_shared = get(
        lit([min_shared_signatures(band_index) for band_index in range(BANDS)]), band
    )
    return scratch.keep(
        signatures.join(doc_counts, "signature")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= min_shared)
        .select("signature", "doc_id")
    )


class _ComponentLinker:
    """Verifies candidate pairs within buckets and tracks each document's component label."""

    def __init__(
        self,
        docs: DataFrame,
        doc_sets: DataFrame,
        buckets: DataFrame,
        percent: int,
        width: int,
        scratch: ScratchSpace,
    ) -> None:
        self._percent = percent
        self._width = width
        self._scratch = scratch
        self._members = scratch.keep(
            doc_sets.join(buckets.select("doc_id").distinct(), "doc_id").select(
                "doc_id",
                col("doc_id").alias("label"),
                (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
            )
        )
        self._texts = scratch.keep(filter_by_ids(docs, self._members))
        self._buckets = buckets
        self._seats = buckets.withColumn("label", col("doc_id"))

    def components(self) -> DataFrame:
        """Return each bucketed ``doc_id`` with its ``label``, the smallest id in its component."""
        n_merged = self._merge(self._tiles_around_leaders(self._seats, 0))
        attempt = 0
        max_unresolved = self._close_settled_buckets()
        if max_unresolved > MAX_OUTSIDERS:
            self._seats = self._scratch.keep(
                self._seats.join(self._able_to_link(), "doc_id")
            )
            max_unresolved = self._close_settled_buckets()
        while max_unresolved > MAX_OUTSIDERS and (
            not attempt or 10 * n_merged >= max_unresolved
        ):
            attempt += 1
            sampled_id = min_by("doc_id", xxhash64("doc_id", lit(attempt))).alias(
                "doc_id"
            )
            candidates = self._scratch.keep(
                self._seats.groupBy("signature", "label").agg(sampled_id)
            )
            n_merged = self._merge(self._tiles_around_leaders(candidates, attempt))
            max_unresolved = self._close_settled_buckets()
        if max_unresolved:
            self._merge(self._tiles_across_components())
        return self._members.select("doc_id", "label")

    def link_counts(self, copy_counts: DataFrame) -> DataFrame:
        """Return ``n_links`` per representative ``doc_id``, counting all ``copies`` of each set.

        Call ``components`` first, since links only occur within a component. Each component is
        split into blocks, and two of its blocks form a tile if they share a bucket.
        """
        percent = self._percent
        width = self._width
        materialize = self._scratch.keep

        def count_tile_links(tile: pa.Table) -> pa.Table:
            return _count_links(tile, percent, width)

        cluster_labels = (
            self._members.filter(col("doc_id") != col("label"))
            .select("label")
            .distinct()
        )
        blocks = self._in_blocks(
            self._members.join(materialize(cluster_labels), "label"), "doc_id", "label"
        )
        blocks = materialize(
            blocks.join(copy_counts, "doc_id").select(
                "doc_id", "label", "block", "copies"
            )
        )
        join_keys = ["signature", "label"]
        bucket_blocks = materialize(
            self._buckets.join(blocks, "doc_id").select(*join_keys, "block").distinct()
        )
        block_pairs = bucket_blocks.toDF(*join_keys, "host").join(
            bucket_blocks.toDF(*join_keys, "guest"), join_keys
        )
        tiles = (
            block_pairs.filter(col("host") <= col("guest"))
            .select("host", "guest")
            .distinct()
        )
        tile_blocks = tiles.withColumn(
            "block", explode(array_distinct(array("host", "guest")))
        )
        tile_docs = (
            materialize(tile_blocks).join(blocks, "block").join(self._texts, "doc_id")
        )
        tile_counts = tile_docs.groupBy("host", "guest").applyInArrow(
            count_tile_links, "doc_id long, n_links long"
        )
        counts = tile_counts.union(copy_counts.select("doc_id", col("copies") - 1))
        return materialize(
            counts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        )

    def _able_to_link(self) -> DataFrame:
        """Return ids of candidates that share enough shingles with other components' candidates."""
        width = self._width

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_text_slices(batches):
                shingles = shingle_sets(rows["text"], width)
                repeated_rows = rows.select(["doc_id", "label"]).take(
                    offsets_to_row_indices(shingles.bounds)
                )
                yield repeated_rows.append_column(
                    "shingle", shingles.values.view(np.int64)
                )

        candidates = self._texts.join(
            self._seats.select("doc_id", "label").distinct(), "doc_id"
        )
        schema = "doc_id long, label long, shingle long"
        doc_shingles = self._scratch.keep(
            candidates.mapInArrow(explode_shingles, schema)
        )
        spans_components = (F.min("label") != F.max("label")).alias("crosses")
        shared_shingles = self._scratch.keep(
            doc_shingles.groupBy("shingle").agg(spans_components).filter("crosses")
        )
        shared_counts = self._weighed(
            doc_shingles.join(shared_shingles, "shingle").groupBy("doc_id").count()
        )
        n_shingles = col("weight") - _DOCUMENT_WEIGHT
        return shared_counts.filter(
            100 * col("count") >= self._percent * n_shingles
        ).select("doc_id")

    def _tiles_around_leaders(self, candidates: DataFrame, attempt: int) -> DataFrame:
        """Build tiles pairing each candidate with its leader, the smallest id in its buckets."""
        leaders = self._scratch.keep(
            candidates.groupBy("signature").agg(F.min("doc_id").alias("leader"))
        )
        followers = (
            candidates.join(leaders, "signature")
            .filter(col("doc_id") != col("leader"))
            .groupBy("doc_id")
            .agg(F.min("leader").alias("leader"))
        )
        blocks = self._in_blocks(self._weighed(followers), "doc_id", "leader", attempt)
        member_id = explode(array("doc_id", "leader")).alias("doc_id")
        return blocks.select(col("block").alias("tile"), member_id).distinct()

    def _tiles_across_components(self) -> DataFrame:
        """Build tiles covering every cross-component pair within each bucket.

        Each document is assigned to one block, with others from its largest bucket. Two blocks are
        paired once, however many buckets they share: a tile holds one block and as many smaller
        paired blocks as fit.
        """
        is_outside_main = col("label") != col("main")
        blocking_key = max_by(
            xxhash64("signature", is_outside_main), struct("size", "signature")
        )
        doc_keys = self._seats.groupBy("doc_id").agg(blocking_key.alias("home"))
        blocks = self._in_blocks(self._weighed(doc_keys), "doc_id", "home")
        blocks = self._scratch.keep(blocks.select("doc_id", "load", "block"))
        bucket_blocks = self._scratch.keep(
            self._seats.join(blocks, "doc_id")
            .groupBy("signature", struct("load", "block").alias("one"))
            .agg(bool_or(is_outside_main).alias("outside"))
        )
        unresolved_blocks = bucket_blocks.filter("outside").select(
            "signature", col("one").alias("other")
        )
        larger = greatest("one", "other")
        smaller = least("one", "other")
        block_pairs = bucket_blocks.join(unresolved_blocks, "signature").select(
            larger["block"].alias("host"),
            smaller["block"].alias("guest"),
            smaller["load"].alias("weight"),
        )
        tiles = self._in_blocks(block_pairs.distinct(), "guest", "host").select(
            col("block").alias("tile"), explode(array("host", "guest")).alias("block")
        )
        return tiles.distinct().join(blocks, "block").select("tile", "doc_id")

    def _weighed(self, docs: DataFrame) -> DataFrame:
        return docs.join(self._members.drop("label"), "doc_id")

    def _in_blocks(
        self, rows: DataFrame, member: str, group: str, seed: int = 0
    ) -> DataFrame:
        """Hash-partition each group into blocks, bounding ``load``, the mean weight per block."""
        rows = self._scratch.keep(rows)
        n_blocks = ceil(F.sum("weight") / BLOCK_WEIGHT)
        load = (F.sum("weight") / n_blocks).alias("load")
        group_sizes = self._scratch.keep(
            rows.groupBy(group).agg(n_blocks.alias("pieces"), load)
        )
        block_index = pmod(xxhash64(member, lit(seed)), "pieces")
        return rows.join(group_sizes, group).withColumn(
            "block", xxhash64(group, block_index)
        )

    def _merge(self, tiles: DataFrame) -> int:
        """Verify tiles, merge linked components and return the decrease in component count."""
        percent, width = self._percent, self._width

        def verify_tile(tile: pa.Table) -> pa.Table:
            labels = tile["label"].to_numpy()
            texts = tile["text"].combine_chunks()
            return _find_spanning_links(labels, texts, percent, width)

        tile_docs = tiles.join(self._members, "doc_id").join(self._texts, "doc_id")
        by_tile = tile_docs.select("tile", "label", "text").groupBy("tile")
        links = by_tile.applyInArrow(verify_tile, "node long, parent long")
        roots = collapse_to_stars(links, self._scratch)
        with_roots = self._members.join(
            roots.withColumnRenamed("node", "label"), "label", "left"
        )
        self._members = self._scratch.keep(
            with_roots.select(
                "doc_id", coalesce("parent", "label").alias("label"), "weight"
            )
        )
        return roots.count()

    def _close_settled_buckets(self) -> int:
        """Keep only buckets with multiple components, adding their ``size`` and ``main`` label.

        Returns the maximum number of members any bucket has outside its main (largest) component.
        """
        labels = self._members.drop("weight")
        bucket_members = self._seats.select("signature", "doc_id").join(
            labels, "doc_id"
        )
        unresolved_buckets = self._scratch.keep(
            bucket_members.groupBy("signature", "label")
            .agg(count("*").alias("members"))
            .groupBy("signature")
            .agg(
                F.sum("members").alias("size"),
                (F.sum("members") - F.max("members")).alias("outsiders"),
                F.max(struct("members", "label"))["label"].alias("main"),
            )
            .filter(col("outsiders") > 0)
        )
        max_unresolved = unresolved_buckets.agg(F.max("outsiders")).first()[0] or 0
        if max_unresolved:
            self._seats = self._scratch.keep(
                bucket_members.join(unresolved_buckets.drop("outsiders"), "signature")
            )
        return max_unresolved


class _ShingleTile:
    """Shingle sets for a bounded number of texts, indexed for exact Jaccard comparison."""

    def __init__(self, texts: pa.Array, percent: int, width: int) -> None:
        shingles = shingle_sets(texts, width)
        self._distinct, self._shingles = np.unique(shingles.values, return_inverse=True)
        self._sizes = shingles.counts
        self._bounds = shingles.bounds
        self._percent = percent

    def links(self, row: int, start: int) -> np.ndarray:
        """Return a mask of the texts from index ``start`` on that are similar to text ``row``."""
        offsets = self._bounds
        in_row = np.zeros(len(self._distinct), bool)
        in_row[self._shingles[offsets[row] : offsets[row + 1]]] = True
        overlap = row_sums(
            in_row[self._shingles[offsets[start] :]], offsets[start:] - offsets[start]
        )
        return 100 * overlap >= self._percent * (
            self._sizes[row] + self._sizes[start:] - overlap
        )


def _find_spanning_links(
    labels: np.ndarray, texts: pa.Array, percent: int, width: int
) -> pa.Table:
    """Compare a tile's documents exactly and link each label to the smallest reachable label.

    Small components are processed first, so the search can stop once only one component remains.
    """
    _, component_indices, component_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    order = np.lexsort((labels, component_sizes[component_indices]))
    labels = labels[order]
    tile = _ShingleTile(texts.take(order), percent, width)
    roots = labels.copy()
    for row in range(len(labels)):
        remaining_roots = roots[row + 1 :]
        if (remaining_roots == roots[row]).all():
            break
        linked_roots = np.append(remaining_roots[tile.links(row, row + 1)], roots[row])
        roots[np.isin(roots, linked_roots)] = linked_roots.min()
    changed = roots != labels
    return pa.table({"node": labels[changed], "parent": roots[changed]})


def _count_links(tile_docs: pa.Table, percent: int, width: int) -> pa.Table:
    """Count each document's links, weighted by copies, across two blocks or within a single one."""
    tile_docs = tile_docs.sort_by("block")
    blocks = tile_docs["block"].to_numpy()
    copy_counts = tile_docs["copies"].to_numpy()
    tile = _ShingleTile(tile_docs["text"].combine_chunks(), percent, width)
    first_block_size = np.count_nonzero(blocks == blocks[0])
    link_counts = np.zeros_like(copy_counts)
    for row in range(first_block_size):
        start = row + 1 if first_block_size == len(tile_docs) else first_block_size
        matches = start + np.flatnonzero(tile.links(row, start))
        link_counts[row] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[row]
    return pa.table({"doc_id": tile_docs["doc_id"], "n_links": link_counts}).filter(
        link_counts > 0
    )
