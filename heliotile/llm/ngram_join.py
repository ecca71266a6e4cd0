"""Jaccard similarity join of documents on word n-grams.

The join is a sparse product of the document-by-n-gram matrix with its own
transpose, computed only where the size bounds let a pair survive:

* columns are ordered rare first, and only the leading columns of a row, as
  many as its size demands, can start a pair;
* started pairs whose sizes, in all or block by block, rule out the threshold are
  dropped;
* the overlap of the rest accumulates over blocks of columns, and a pair is
  dropped as soon as its count plus the most that the remaining blocks can add
  falls short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed, join_small
from heliotile.llm.components import connected_components, smallest_reachable
from heliotile.llm.text_hash import mix, shingle_set, utf8

#: Counters of the frequency sketch that orders columns; its size is fixed.
SLOTS = 1 << 20
#: Blocks of columns in which overlap counts accumulate (their number is fixed by the hash bits used).
COLUMN_BLOCKS = 8
#: Coarse and fine blocks whose sizes alone bound an overlap.
SIZE_BLOCKS, FINE_BLOCKS = 64, 1024
#: Documents in a block of rows, and columns multiplied at once.
ROW_BLOCK, COLUMNS_AT_ONCE = 512, 4096


def _number_lists(rows: list[np.ndarray], width: int) -> pa.ListArray:
    """Equally long rows of whole numbers as an Arrow list column."""
    offsets = np.arange(0, width * len(rows) + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.array(rows, dtype=np.int32).ravel()))


def _profile(words: int):
    """Per row: set size, a 128-bit digest of the set and the sizes of its blocks.  Per task: its frequent sketch counters."""
    names = ["id", "size", "h1", "h2", "sizes", "slot", "uses"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            sizes, first, second, blocks = [], [], [], []
            for text in utf8(batch.column("text")):
                grams = shingle_set(text, words)
                blocks.append(np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=SIZE_BLOCKS))
                np.add.at(seen, (grams >> np.uint64(44)).astype(np.int64), 1)
                sizes.append(len(grams))
                first.append(int(grams.sum(dtype=np.uint64)))
                second.append(int(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(first, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(second, dtype=np.uint64).view(np.int64)),
                    _number_lists(blocks, SIZE_BLOCKS),
                    none,
                    none,
                ],
                names,
            )
        often = np.flatnonzero(seen > 8 + 4 * seen.mean())
        none = pa.nulls(len(often), pa.int64())
        no_sizes = pa.nulls(len(often), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([none, none, none, none, no_sizes, pa.array(often), pa.array(seen[often])], names)

    return run


def _leading_columns(words: int, percent: int, rank):
    """Per row: the rarest columns in order, of which a similar row must share at least one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = rank.value
        for batch in batches:
            offsets, values = [0], []
            for text in utf8(batch.column("text")):
                grams = shingle_set(text, words)
                size = len(grams)
                take = size - -(-percent * size // 100) + 1 if size else 0
                # the frequency class goes into the top bits, so one number orders and names a column
                key = (order[(grams >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(57)) | (grams >> np.uint64(7))
                values.append(np.sort(np.partition(key, take - 1)[:take] if take < size else key))
                offsets.append(offsets[-1] + len(values[-1]))
            flat = np.concatenate(values).view(np.int64) if values else np.empty(0, dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "columns"])

    return run


def _column_blocks(words: int):
    """Per row: its other columns, its set dealt to blocks of columns, and the sizes of fine blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, values, fine, offset = [0], [], [], 0
            for text in utf8(batch.column("text")):
                grams = shingle_set(text, words)  # sorted, so a block is a range of hashes
                edges = np.arange(1, COLUMN_BLOCKS, dtype=np.uint64) << np.uint64(61)
                cuts.extend(offset + np.append(np.searchsorted(grams, edges), len(grams)))
                offset += len(grams)
                values.append(grams.view(np.int64))
                fine.append(np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=FINE_BLOCKS))
            flat = pa.array(np.concatenate(values)) if values else pa.array([], pa.int64())
            inner = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), flat)
            rows = pa.array(np.arange(0, len(cuts), COLUMN_BLOCKS), pa.int32())
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.ListArray.from_arrays(rows, inner), _number_lists(fine, FINE_BLOCKS)],
                [*kept, "blocks", "sizes"],
            )

    return run


def _similar_enough(a: str, b: str, percent: int) -> Column:
    """Accumulate the overlap of two blocked sets, giving up once the bound can't be met."""
    return F.expr(f"""
        aggregate(
          sequence(0, {COLUMN_BLOCKS - 1}),
          named_struct('met', 0L, 'rest', aggregate(zip_with({a}, {b}, (x, y) -> cast(least(size(x), size(y)) as long)), 0L, (s, x) -> s + x)),
          (s, i) -> if({100 + percent} * (s.met + s.rest) < {percent} * (a_size + b_size), s, named_struct(
            'met', s.met + size(array_intersect({a}[i], {b}[i])),
            'rest', s.rest - least(size({a}[i]), size({b}[i])))),
          s -> {100 + percent} * (s.met + s.rest) >= {percent} * (a_size + b_size))""")


def _within_sizes(pairs: DataFrame, sized: DataFrame, percent: int) -> DataFrame:
    """The pairs whose block sizes still allow the threshold: a block's overlap is at most its smaller side."""
    sizes = lambda name: sized.select(F.col("id").alias(name), F.col("sizes").alias(f"{name}_sizes"))
    most = "aggregate(zip_with(a_sizes, b_sizes, (x, y) -> least(x, y)), 0L, (s, x) -> s + x)"
    return checkpointed(
        pairs.join(sizes("b"), "b")
        .join(sizes("a"), "a")
        .where(f"{100 + percent} * {most} >= {percent} * (a_size + b_size)")
        .select("a", "b", "a_size", "b_size")
    )


def _verified(pairs: DataFrame, described: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold; whole sets move only for pairs that the bounds leave."""
    def blocked(pairs: DataFrame, *columns: str) -> DataFrame:
        wanted = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        rows = join_small(texts, wanted, ["id"], "left_semi")
        return checkpointed(rows.mapInArrow(_column_blocks(words), "id long, blocks array<array<long>>, sizes array<int>").select("id", *columns))

    pairs = _within_sizes(pairs, described, percent)
    pairs = _within_sizes(pairs, blocked(pairs, "sizes"), percent)
    sets = blocked(pairs, "blocks")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("blocks").alias(f"{name}_blocks"))
    return checkpointed(
        pairs.join(side("b"), "b").join(side("a"), "a").where(_similar_enough("a_blocks", "b_blocks", percent)).select("a", "b")
    )


def _block_product(table: pa.Table, percent: int) -> pa.Table:
    """Links between two blocks of documents, as one tree per group, from the product of their incidence rows."""
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    table = table.sort_by("id")
    ids, part = table.column("id").to_numpy(), table.column("part").to_numpy()
    blocks = table.column("blocks").combine_chunks().flatten()
    sizes = pc.list_value_length(blocks).to_numpy().reshape(len(ids), COLUMN_BLOCKS).astype(np.int64)
    columns = blocks.flatten().to_numpy()
    cell = np.repeat(np.arange(sizes.size), sizes.ravel())
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    total = sizes.sum(axis=1)
    needed = percent * (total[left][:, None] + total[right][None, :])
    met, rest = np.zeros(needed.shape, dtype=np.int64), total.copy()
    for k in range(COLUMN_BLOCKS):
        here = cell % COLUMN_BLOCKS == k
        _, column, uses = np.unique(columns[here], return_inverse=True, return_counts=True)
        common = np.cumsum(uses > 1) - 1  # a column of one document adds nothing
        both = uses[column] > 1
        row, column = cell[here][both] // COLUMN_BLOCKS, common[column[both]]
        for at in range(0, int((uses > 1).sum()), COLUMNS_AT_ONCE):
            some = (column >= at) & (column < at + COLUMNS_AT_ONCE)
            incidence = np.zeros((len(ids), COLUMNS_AT_ONCE), dtype=np.float32)
            incidence[row[some], column[some] - at] = 1
            incidence = incidence[:, : int(column[some].max()) - at + 1]
            met += (incidence[left] @ incidence[right].T).astype(np.int64)
        rest -= sizes[:, k]
        most = met + np.minimum(rest[left][:, None], rest[right][None, :])
        linked = (100 + percent) * most >= needed
        if not linked.any():
            break
    if low == high:
        np.fill_diagonal(linked, False)
    root = smallest_reachable(linked, left, right, len(ids))
    some = root != np.arange(len(ids))
    return pa.table({"a": ids[some], "b": ids[root[some]]})


def jaccard_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of documents linked by n-gram similarity: one row per input row.

    Two documents link when ``100 * intersection >= percent * union`` of their
    sets of distinct runs of ``words`` words (A-Z lower-cased; words are parted by
    ASCII white space; a shorter text is one run).  Returns the id, ``n_shingles``
    (set size) and ``component_id`` (smallest id reachable by links, itself
    included).

    Equal sets are folded first.  Each leading column then names its most
    central document as a hub, and every document is checked against its likeliest hub;
    after that, only documents that still lie in different groups are compared with
    each other: those of one hub by multiplying whole blocks of rows, which returns
    one tree of links per group, the others pair by pair.  So a group of n
    near copies costs about n checks, while every link that joins two groups is
    found.  A text is read whole, whatever its length.

    Null or word-free texts have no set and link with nothing.  Rows of one id are
    one node of the graph; a null id gives a null ``component_id``.  An empty table
    gives an empty result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profiled = checkpointed(texts.mapInArrow(_profile(words), "id long, size long, h1 long, h2 long, sizes array<int>, slot long, uses long"))
    rows = profiled.where("slot is null").select("id", "size", "h1", "h2")

    # frequency classes of the sketch's counters: at most SLOTS small numbers, whatever the corpus
    frequent = profiled.where("slot is not null").groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
    rank = np.zeros(SLOTS, dtype=np.uint8)
    rank[frequent.column("slot").to_numpy()] = np.log2(frequent.column("uses").to_numpy()).clip(0, 62)
    rank = documents.sparkSession.sparkContext.broadcast(rank)

    sets = rows.where("size > 0 and id is not null")
    classes = checkpointed(sets.groupBy("h1", "h2", "size").agg(F.min("id").alias("first")))
    copies = sets.join(classes, ["h1", "h2", "size"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    one_each = classes.groupBy(F.col("first").alias("id")).agg(F.max("size").alias("size"))
    folded = checkpointed(copies.select(F.col("a").alias("id")).distinct().join(one_each, "id", "left_anti"))

    described = profiled.where("size > 0 and id is not null").select("id", "sizes")
    leading = texts.where("id is not null").mapInArrow(_leading_columns(words, percent, rank), "id long, columns array<long>")
    fits = f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)"
    # most leading columns belong to one document; counting where they are dealt to drops those before anything is stored
    postings = join_small(leading, folded, ["id"], "left_anti").select("id", F.posexplode("columns").alias("place", "column"))
    shared = checkpointed(
        postings.withColumn("uses", F.count("*").over(Window.partitionBy("column"))).where("uses > 1").withColumn("place", F.col("place").cast("short"))
    )
    # the document whose leading columns are used most lies in the middle of its near copies
    middle = shared.groupBy("id").agg(F.sum("uses").alias("weight")).join(one_each, "id")
    hubs = shared.join(middle, "id").groupBy("column").agg(F.max(F.struct("weight", "id", "size")).alias("hub"))
    started = shared.select("column", F.col("id").alias("a")).join(hubs, "column").select("a", F.col("hub.id").alias("b"), F.col("hub.size").alias("b_size"))
    started = started.where("a != b").groupBy("a", "b", "b_size").agg(F.count("*").alias("shared"))
    pair = ["a", "b", "a_size", "b_size"]
    # each document is first checked against the one hub that it shares most leading columns with
    counted = started.join(one_each.select(F.col("id").alias("a"), F.col("size").alias("a_size")), "a").where(fits)
    likely = counted.groupBy("a", "a_size").agg(F.max(F.struct("shared", "b", "b_size")).alias("hub")).select("a", "a_size", "hub.b", "hub.b_size")
    likely = checkpointed(likely)
    near_hub = _verified(likely, described, texts, words, percent)
    group = connected_components(near_hub, "a", "b").withColumnRenamed("component_id", "grouped")
    members = checkpointed(
        shared.select("id").distinct()
        .join(one_each, "id")
        .join(group, "id", "left")
        .join(likely.select(F.col("a").alias("id"), F.col("b").alias("home")), "id", "left")
        .withColumns({"grouped": F.coalesce("grouped", "id"), "home": F.coalesce("home", "id")})
    )

    # documents of one hub that are still apart: whole blocks of rows are multiplied
    apart = members.groupBy("home").agg(F.min("grouped").alias("low"), F.max("grouped").alias("high"), F.count("*").alias("n"))
    apart = apart.where("low < high").select("home", F.ceil(F.col("n") / ROW_BLOCK).cast("int").alias("parts"))
    placed = checkpointed(
        members.join(apart, "home").select("id", "home", "parts", F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int").alias("part"))
    )
    # the texts, not the larger sets, meet their places, and rows of one id may both be multiplied
    sets = join_small(texts, placed, ["id"], "inner").select("id", "text", "home", "parts", "part")
    sets = sets.mapInArrow(_column_blocks(words), "id long, home long, parts int, part int, blocks array<array<long>>, sizes array<int>")
    within = checkpointed(
        sets.drop("sizes")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("home", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "part", "blocks")
        .groupBy("home", "low", "high")
        .applyInArrow(lambda table: _block_product(table, percent), "a long, b long")
    )
    # documents of different hubs that share a leading column: its places in both rows bound what they can have in common,
    # as nothing before the first shared column is shared
    same_column = Window.partitionBy("column")
    open_rows = shared.select("id", "column", "place").join(members, "id")
    open_rows = open_rows.withColumns({"low": F.min("grouped").over(same_column), "high": F.max("grouped").over(same_column)})
    open_rows = checkpointed(open_rows.where("low < high").drop("low", "high"))
    side = lambda name: open_rows.select("column", F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("size", "place", "grouped", "home")])
    reach = f"{100 + percent} * least(a_size - a_place, b_size - b_place) >= {percent} * (a_size + b_size)"
    across = side("a").join(side("b"), "column").where("a_grouped < b_grouped and a_home != b_home").where(fits).where(reach).select(pair).distinct()
    between = _verified(across, described, texts, words, percent)

    links = copies.unionByName(near_hub).unionByName(within).unionByName(between)
    found = connected_components(links, "a", "b")
    return rows.join(found, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` whose sets of 3-word runs are at least 90 % alike."""
    return jaccard_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
