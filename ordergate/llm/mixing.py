"""Mix sources to target weights, in blocks of a fixed number of words. SQL functions only.

1. Each source's documents are laid end to end and cut into numbered blocks.
2. Each output shard draws from a multinomial how many of its slots go to each source.
3. A source's k-th slot overall takes the block that a pseudorandom permutation maps k to, with a
   new permutation for each pass over the source.
4. Slots and blocks are joined by source and index.

Only word counts are shuffled to plan a mix. Texts are read when `blocks` or `documents` ask.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.session import freeze

# A source is laid out in so many stretches, so that no task sorts a whole large source.
_PACKING_BUCKETS = 1024
_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    `packed` has a row per document. `spans` has one for each stretch of a document in a slot:
    `shard`, `slot`, `epoch`, `offset` (in the block), `doc_id`, `first_word` and `length`.
    """

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Per document: `size`, `source_size`, its source's `target`, and the words `taken`."""
        taken = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        used = self.packed.join(taken, "doc_id", "left").fillna({"taken": 0})
        return used.select("doc_id", "size", "source_size", "target", "taken", "source")

    def blocks(self) -> DataFrame:
        """The mix itself: `shard`, `slot`, `source`, `doc_ids` and `words` of every block."""

        def fill(words: Column) -> Column:
            return F.transform(
                "spans", lambda span: span.withField("words", _slice_span(words, span))
            )

        filled = self._with_spans().select(
            "row.source", F.inline(frames.bind(_words(), fill))
        )
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "words")))
        return filled.groupBy("shard", "slot", "source").agg(
            parts["doc_id"].alias("doc_ids"), F.flatten(parts["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """The input's rows and columns, once for each pass that takes any of their words.

        A document that a pass takes whole keeps its text. Any other has only the words taken, in
        order, joined by spaces.
        """
        epochs = F.explode(F.array_distinct("spans.epoch"))
        passes = self._with_spans().withColumn("epoch", epochs)
        own = F.filter("spans", lambda span: span["epoch"] == F.col("epoch"))
        taken = F.aggregate(
            own["length"], F.lit(0), lambda total, length: total + length
        )
        part = frames.bind(
            _words(), lambda words: F.transform(own, lambda s: _slice_span(words, s))
        )
        text = F.when(taken < F.col("size"), F.array_join(F.flatten(part), " "))
        row = F.col("row").withField("text", F.coalesce(text, "row.text"))
        return passes.select(F.inline(F.array(row)))

    def _with_spans(self) -> DataFrame:
        span = F.struct(
            "first_word", "length", "epoch", "shard", "slot", "offset", "doc_id"
        )
        spans = self.spans.groupBy("doc_id").agg(
            F.max("size").alias("size"),
            F.sort_array(F.collect_list(span)).alias("spans"),
        )
        rows = frames.deduplicate_by_id(frames.drop_null_ids(self.docs), _row_key())
        return rows.select("doc_id", F.struct("*").alias("row")).join(spans, "doc_id")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weigh the sources by `cycle`, repeating, in code point order with null last."""
    place = (
        F.row_number().over(_all_sources_window().orderBy(F.asc_nulls_last("source")))
        - 1
    )
    weight = F.get(F.lit([float(value) for value in cycle]), place % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`, `text`) by `weights` (`source`, `weight`).

    The sources share `budget` times all words by weight. A target stops at `max_epochs` times its
    source's size, and the excess goes to the others. Each source gives its target to the word:
    draws past it are void, and one closing shard makes up what the draws left short. So the last
    shards vary in size, and a block is short only at the end of a pass or of the target. Equal
    input and `seed` give the same mix, however the rows are partitioned.

    Null is a source like any other. A source without a positive weight gives nothing, and repeated
    weights add up. A null or empty text has size 0. Rows without `doc_id` are left out; of rows
    that share one, a hash picks one. Other columns are only carried into `Mix.documents`.
    """
    size = (
        F.regexp_count(frames.sanitize_text(), F.lit(frames.WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    counted = frames.drop_null_ids(docs).select(
        "doc_id", F.struct(_row_key(), "source", size).alias("of")
    )
    chosen = counted.groupBy("doc_id").agg(F.min("of").alias("of"))
    sizes = freeze(chosen.select("doc_id", "of.source", "of.size"))
    sources = freeze(
        _compute_quotas(
            _compute_targets(sizes, weights, budget, max_epochs), block_words
        )
    )

    packed = _pack_documents(sizes, sources, seed)
    slots = _assign_slots(
        _sample_shard_counts(sources, shard_blocks, seed), block_words, seed
    )
    spans = (
        _split_into_blocks(packed, block_words)
        .join(slots, ["source_no", "block"])
        .withColumn(
            "length", F.least("length", F.col("room") - F.col("offset")).cast("int")
        )
        .where(F.col("length") > 0)
    )
    return MixPlan(docs, packed, spans.drop("room"))


def permute(index: Column, count: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0..count-1: the swap-or-not shuffle of Hoang et al. (2012)."""

    def swap(place: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), count) - place, count)
        coin = F.xxhash64(key, turn, F.greatest(place, partner))
        return F.when(coin < 0, partner).otherwise(place)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Fill the sources like vessels: all rise with their weight, and each stops at its cap.

    Taken in the order in which they fill up, the level is the highest that any source would reach
    if all before it were full.
    """
    given = weights.groupBy(F.col("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    cap = F.col("source_size") * max_epochs
    filling = _all_sources_window().orderBy((cap / weight).asc_nulls_last(), "source")
    full = F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - cap
    rising = (
        F.sum(weight).over(_all_sources_window()) - F.sum(weight).over(filling) + weight
    )
    left = F.sum("source_size").over(_all_sources_window()) * float(budget) - full
    target = F.least(
        cap, F.coalesce(F.max("level").over(_all_sources_window()) * weight, F.lit(0.0))
    )
    return (
        totals.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
        .withColumn("level", F.try_divide(left, rising))
        .select("source", "source_size", target.alias("target"))
    )


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Number the sources, and give each one ticket for every slot that its target needs."""
    size = F.greatest("source_size", F.lit(1))
    words = F.round("target").cast("bigint")
    blocks = _div(size + block_words - 1, block_words)
    quota = _div(words, size) * blocks + _div(
        words % size + block_words - 1, block_words
    )
    by_name = _all_sources_window().orderBy("source")
    return targets.withColumns(
        {
            "source_no": F.row_number().over(by_name),
            "words": words,
            "blocks": blocks,
            "quota": quota,
            "first_ticket": F.sum(quota).over(by_name) - quota,
        }
    )


def _pack_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Give each document its `start` among the words of its source: lane by lane, then by hash."""
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    laned = sizes.withColumn("lane", F.pmod(shuffled, F.lit(_PACKING_BUCKETS)))
    named = sources.select(
        F.col("source").alias("named"), "source_no", "source_size", "target"
    )
    same_source = F.col("source").eqNullSafe(F.col("named"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("lane")) - F.col(
        "words"
    )
    lanes = (
        laned.groupBy("source", "lane")
        .agg(F.sum("size").alias("words"))
        .select("source", F.col("lane").alias("lane_no"), before.alias("lane_start"))
        .join(named, same_source)
        .drop("source")
    )
    in_lane = Window.partitionBy("source", "lane").orderBy(shuffled, "doc_id")
    return (
        laned.withColumn("within", F.sum("size").over(in_lane) - F.col("size"))
        .join(lanes, same_source & (F.col("lane") == F.col("lane_no")))
        .withColumn("start", F.col("lane_start") + F.col("within"))
        .select(
            "doc_id", "source", "source_no", "size", "start", "source_size", "target"
        )
    )


def _split_into_blocks(packed: DataFrame, block_words: int) -> DataFrame:
    start = F.col("start")
    stop = F.col("start") + F.col("size")
    touched = F.sequence(_div(start, block_words), _div(stop - 1, block_words))
    block_start = F.col("block") * block_words
    first = F.greatest(start, block_start)
    return (
        packed.where(F.col("size") > 0)
        .withColumn("block", F.explode(touched))
        .select(
            "source_no",
            "block",
            "doc_id",
            "size",
            (first - block_start).cast("int").alias("offset"),
            (first - start).cast("int").alias("first_word"),
            (F.least(stop, block_start + block_words) - first).alias("length"),
        )
    )


def _sample_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Each shard's count per source, as the range `first_draw` to `stop_draw` of its slots.

    Every slot draws one of all tickets with replacement, which makes a shard's counts multinomial.
    """
    total, count = sources.agg(
        F.coalesce(F.sum("quota"), F.lit(0)), F.count("*")
    ).first()
    # Tickets are looked up in as many equal stacks as there are sources, by an equi-join.
    stack = total // max(count, 1) + 1
    first = F.col("first_ticket")
    last = F.col("first_ticket") + F.col("quota") - 1
    drawing = sources.where(F.col("quota") > 0)
    stacks = F.explode(F.sequence(_div(first, stack), _div(last, stack))).alias("stack")
    holders = drawing.select("source_no", "first_ticket", "quota", stacks)
    ticket = F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), "id"), F.lit(max(total, 1)))
    drawn = (
        sources.sparkSession.range(total)
        .select(_div(F.col("id"), shard_blocks).alias("shard"), ticket.alias("ticket"))
        .withColumn("stack", _div(F.col("ticket"), stack))
        .join(
            F.broadcast(holders) if 2 * count <= frames.MAX_BROADCAST_IDS else holders,
            "stack",
        )
        .where(F.col("ticket").between(first, last))
        .groupBy("shard", "source_no")
        .count()
    )
    closing = drawing.select(F.lit(-(-total // shard_blocks)), "source_no", "quota")
    reached = F.sum("count").over(Window.partitionBy("source_no").orderBy("shard"))
    return (
        drawn.union(closing)
        .join(sources, "source_no")
        .withColumns(
            {
                "first_draw": reached - F.col("count"),
                "stop_draw": F.least(reached, "quota"),
            }
        )
        .where(F.col("first_draw") < F.col("stop_draw"))
    )


def _assign_slots(counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """The block of every slot, and the `room` in words that its source's target has left."""
    draws = F.explode(F.sequence("first_draw", F.col("stop_draw") - 1))
    epoch = _div(F.col("draw"), F.col("blocks"))
    index = F.col("draw") % F.col("blocks")
    whole = _div(F.col("source_size"), block_words)
    permuted = permute(index, whole, F.col("key"))
    in_shard = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "draw"), "source_no", "draw"
    )
    return (
        counts.repartition(frames.shuffle_partitions(counts.sparkSession), "shard")
        .withColumn("draw", draws)
        .withColumn("key", F.xxhash64(F.lit(seed), "source_no", epoch))
        .select(
            "shard",
            (F.row_number().over(in_shard) - 1).alias("slot"),
            "source_no",
            epoch.alias("epoch"),
            # A short last block comes last in every pass.
            F.when(index < whole, permuted).otherwise(index).alias("block"),
            (F.col("words") - epoch * F.col("source_size") - index * block_words).alias(
                "room"
            ),
        )
    )


def _all_sources_window() -> Window:
    """A window over a table with one row per source."""
    return Window.partitionBy()


def _row_key() -> Column:
    return F.xxhash64(F.col("source").isNull(), "source", "text")


def _div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _words() -> Column:
    return F.regexp_extract_all(
        frames.sanitize_text("row.text"), F.lit(frames.WORD_PATTERN), 0
    )


def _slice_span(words: Column, span: Column) -> Column:
    return F.slice(words, span["first_word"] + 1, span["length"])
