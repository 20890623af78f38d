"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), in built-in functions only.

A signature is a common word together with the chain of content words after it. Prose is full of such spots, while menus
and link lists have few, so a fingerprint mostly describes a page's main text.

Across a corpus, equal sets collapse into classes, which meet in inverted lists per length partition and signature.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.components import find_connected_components
from pricetrail.distributed.joins import LookupTable, lookup_join, with_group_aggregates
from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.rows import with_join_hint

# Articles, conjunctions, prepositions and auxiliaries of English, French, German and Spanish, one language per line.
COMMON_WORDS = (
    "a an and are as at be by for from has have in is it of on that the this to was were will with "
    "au avec dans de des du en est et la le les par pour que qui sur un une "
    "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu "
    "con de del el en es la las lo los no para por que se un una y"
).split()

# Keeps rounding from pruning a pair that is exactly at a threshold.
_EPSILON = 1e-9
_POSTING_LIST_KEYS = ["partition", "signature"]
# How many of a set's preceding signatures an entry carries, to tell that a pair has met in an earlier list.
_REMEMBERED = 4


@dataclass(frozen=True)
class SpotSigs:
    """A way of fingerprinting texts, and the comparisons that go with it.

    Attributes:
        anchors: The common words, in lower case. All other words are content words.
        chain_length: The content words in a signature; fewer at the end of a text.
        spot_distance: A chain takes every n-th content word.
    """

    anchors: tuple[str, ...] = tuple(COMMON_WORDS)
    chain_length: int = 2
    spot_distance: int = 1

    def signatures(self, text: Column | str) -> Column:
        """The set of a text's signature hashes, as a sorted array of bigints.

        Words are runs of letters and digits, lowered. In a text without any anchor every word starts a chain, so that
        it still has a fingerprint of its own. A null or wordless text has the empty set.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
        )
        return F.sort_array(
            F.array_distinct(
                _evaluate_once(_evaluate_once(words, self._sorted_out), self._chains)
            )
        )

    def compare(
        self, rows: DataFrame, others: Mapping[str, str], floor: float = 0.1
    ) -> DataFrame:
        """Compare each row's `text` with other texts of the same row, such as earlier versions of it.

        Adds `signatures`, and for each name in `others` the `<name>_signatures` of the column it maps to and their
        `likeness` as `near_<name>`.
        """
        columns = {
            "signatures": "text",
            **{f"{name}_signatures": column for name, column in others.items()},
        }
        signed = rows.withColumns(
            {name: self.signatures(column) for name, column in columns.items()}
        )
        return signed.withColumns(
            {
                f"near_{name}": likeness(
                    F.col("signatures"), F.col(f"{name}_signatures"), floor
                )
                for name in others
            }
        )

    def group(
        self, docs: DataFrame, threshold: float = 0.8, tile_size: int = 512
    ) -> DataFrame:
        """One row per input row: `doc_id`, and `component_id`, the least id that a chain of `match` links leads to.

        A flood of near copies is never paired up. Each set is first compared with one pivot per list, which joins most
        of a flood. Then only the sets outside a list's largest group are compared with the rest of it, so no chain is
        lost. Null and empty texts form one group, and a group of only rows without an id has a null id.
        """
        members, sets = self._classes(docs)
        entries = _build_inverted_index(sets.table, threshold)
        joined = stage_to_parquet(
            _verify_pairs(_generate_pivot_pairs(entries), sets, threshold),
            "pivot-links",
        )
        grouped = stage_to_parquet(_with_roots(entries, joined), "grouped-lists")
        open_pairs = _generate_candidate_pairs(
            _exclude_largest_groups(grouped), grouped, threshold, tile_size
        ).filter("root != other_root")
        links = joined.union(
            stage_to_parquet(_verify_pairs(open_pairs, sets, threshold), "links")
        )
        led = with_group_aggregates(
            _with_roots(members, links), ["root"], component_id=F.min("doc_id")
        )
        return led.select("doc_id", "component_id")

    def match(
        self, docs: DataFrame, threshold: float = 0.8, tile_size: int = 512
    ) -> tuple[DataFrame, DataFrame]:
        """Find all documents whose signature sets have a Jaccard similarity of at least `threshold`.

        Many different but similar texts have quadratically many links; `group` does without listing them. `tile_size`
        is the number of sets beyond which a list is split over tasks. It never changes the result.

        Returns:
            The members: `doc_id` and `class_id` for every input row. Documents with equal sets, empty ones too, form a
            class, named by a digest of the set.
            The links between classes: `class_id`, the greater `other_class_id` and their `likeness`.
        """
        members, sets = self._classes(docs)
        entries = _build_inverted_index(sets.table, threshold)
        pairs = _generate_candidate_pairs(
            entries, entries, threshold, tile_size
        ).filter("class_id < other_class_id")
        return members, _verify_pairs(pairs, sets, threshold)

    def _classes(self, docs: DataFrame) -> tuple[DataFrame, LookupTable]:
        """Each row's `doc_id` and `class_id`, and the `signatures` of each class."""
        signed = docs.select("doc_id", self.signatures("text").alias("signatures"))
        members = stage_to_parquet(
            signed.withColumn(
                "class_id", F.md5(format_fingerprint(F.col("signatures")))
            ),
            "signatures",
        )
        return members.drop("signatures"), LookupTable(
            members.drop("doc_id").dropDuplicates(["class_id"]), ["class_id"]
        )

    def _sorted_out(self, words: Column) -> Column:
        """The words, the places of the anchors among them, and the content words."""
        places = F.transform(
            words, lambda word, place: F.when(word.isin(*self.anchors), place)
        )
        content = F.filter(words, lambda word: ~word.isin(*self.anchors))
        return F.struct(
            words.alias("words"),
            F.filter(places, F.isnotnull).alias("spots"),
            content.alias("content"),
        )

    def _chains(self, text: Column) -> Column:
        def signature(head: Column, content_before: Column) -> Column:
            steps = range(
                self.spot_distance - 1,
                self.chain_length * self.spot_distance,
                self.spot_distance,
            )
            return F.xxhash64(
                head, *(F.get(text["content"], content_before + step) for step in steps)
            )

        # Of the words before the n-th anchor, n are anchors and the rest are content words.
        spotted = F.transform(
            text["spots"],
            lambda place, nth: signature(F.get(text["words"], place), place - nth),
        )
        unanchored = F.transform(
            text["content"], lambda word, place: signature(word, place + 1)
        )
        return F.when(F.size(text["spots"]) > 0, spotted).otherwise(unanchored)


def format_fingerprint(signatures: Column) -> Column:
    """A signature set as a string: its hashes in hexadecimal, joined by spaces."""
    return F.lower(F.array_join(F.transform(signatures, F.hex), " "))


def length_partition(size: Column, threshold: float) -> Column:
    """Partition sets by length so that two with a similarity of `threshold` are in the same or adjacent partitions."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return F.floor(F.ln(F.greatest(size, F.lit(1))) / (_EPSILON - math.log(threshold)))


def likeness(one: Column, other: Column, floor: float) -> Column:
    """The Jaccard similarity of two signature sets, or 0 if it is below `floor`. Two empty sets have likeness 1.

    Sets whose partitions or lengths rule the floor out are not intersected.
    """
    shorter = F.least(F.size(one), F.size(other))
    longer = F.greatest(F.size(one), F.size(other))
    are_neighbours = (
        length_partition(longer, floor) - length_partition(shorter, floor) <= 1
    )

    def jaccard(shared: Column) -> Column:
        similarity = shared / (shorter + longer - shared)
        return F.when(similarity >= floor, similarity).otherwise(0.0)

    may_reach = are_neighbours & (shorter >= (floor - _EPSILON) * longer)
    intersected = _evaluate_once(F.size(F.array_intersect(one, other)), jaccard)
    return F.when(longer == 0, 1.0).when(may_reach, intersected).otherwise(0.0)


def _build_inverted_index(classes: DataFrame, threshold: float) -> DataFrame:
    """An entry for each of a set's rarest signatures, in its own partition and as a guest in the next.

    A set needs to list only so many that a partner lacking all of them falls short. Rarest first keeps boilerplate out
    of the lists. An entry tells how many signatures are `remaining` from it on, and the last few `earlier` ones.
    """
    postings = classes.select("class_id", F.explode("signatures").alias("signature"))
    common = postings.groupBy("signature").count().filter(F.col("count") > 1)
    counted = lookup_join(postings, common, ["signature"], "left").groupBy("class_id")
    ranked = counted.agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias(
            "rarest_first"
        )
    )
    size = F.size("rarest_first")
    place = F.col("place")
    prefix = F.slice(
        "rarest_first",
        1,
        (size - F.ceil(size * (threshold - _EPSILON)) + 1).cast("int"),
    )
    listed = ranked.select("*", F.posexplode(prefix).alias("place", "entry")).filter(
        F.col("entry.count").isNotNull()
    )
    n_earlier = F.least(place, F.lit(_REMEMBERED))
    entries = listed.select(
        "class_id",
        "entry.signature",
        size.alias("size"),
        (size - place).alias("remaining"),
        F.slice("rarest_first", place - n_earlier + 1, n_earlier)["signature"].alias(
            "earlier"
        ),
    ).withColumn("is_guest", F.explode(F.lit([False, True])))
    partition = length_partition(F.col("size"), threshold) + F.col("is_guest").cast(
        "int"
    )
    return stage_to_parquet(
        entries.withColumn("partition", partition), "signature-lists"
    )


def _generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry with one member of its list. Every list draws its own, so a set gets several tries."""
    pivot = F.min_by("class_id", F.xxhash64("class_id", *_POSTING_LIST_KEYS))
    return with_group_aggregates(
        entries.select(*_POSTING_LIST_KEYS, "class_id"),
        _POSTING_LIST_KEYS,
        other_class_id=pivot,
    )


def _with_roots(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add `root`, the least class that the links connect a row's class to."""
    roots = find_connected_components(
        links, "class_id", "other_class_id"
    ).withColumnRenamed("node", "class_id")
    return lookup_join(rows, roots, ["class_id"], "left").withColumn(
        "root", F.coalesce("root", "class_id")
    )


def _exclude_largest_groups(grouped: DataFrame) -> DataFrame:
    """The entries outside the largest group of their list. Of two entries in different groups, at least one is."""
    sizes = grouped.groupBy(*_POSTING_LIST_KEYS, "root").count()
    largest = sizes.groupBy(*_POSTING_LIST_KEYS).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    return stage_to_parquet(
        lookup_join(grouped, largest, _POSTING_LIST_KEYS)
        .filter("root != largest")
        .drop("largest"),
        "outsiders",
    )


def _generate_candidate_pairs(
    seekers: DataFrame, entries: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Each seeker with the entries of its list that could still reach the threshold, as columns `other_<name>`."""
    sides = seekers.select(*_POSTING_LIST_KEYS, F.lit(True).alias("seeks")).union(
        entries.select(*_POSTING_LIST_KEYS, F.lit(False))
    )
    rows, columns = (
        F.ceil(F.count_if(side) / tile_size)
        for side in (F.col("seeks"), ~F.col("seeks"))
    )
    grids = sides.groupBy(*_POSTING_LIST_KEYS).agg(
        rows.alias("rows"), columns.alias("columns")
    )
    crowded = with_join_hint(
        stage_to_parquet(grids.filter(F.col("rows") * F.col("columns") > 1), "crowded")
    )

    def tiled(side: DataFrame, own: str, other: str) -> DataFrame:
        n_own, n_other = (F.coalesce(f"{axis}s", F.lit(1)) for axis in (own, other))
        placed = side.join(crowded, _POSTING_LIST_KEYS, "left").withColumn(
            own, F.pmod(F.xxhash64("class_id"), n_own)
        )
        return placed.withColumn(
            other, F.explode(F.sequence(F.lit(0), n_other - 1))
        ).drop("rows", "columns")

    names = {
        name: f"other_{name}"
        for name in entries.columns
        if name not in _POSTING_LIST_KEYS
    }
    sought = lookup_join(
        entries,
        seekers.select(*_POSTING_LIST_KEYS).distinct(),
        _POSTING_LIST_KEYS,
        "left_semi",
    )
    residents = tiled(sought, "column", "row").withColumnsRenamed(names).hint("merge")
    needed = (threshold / (1 + threshold) - _EPSILON) * (
        F.col("size") + F.col("other_size")
    )
    return (
        tiled(seekers, "row", "column")
        .join(residents, [*_POSTING_LIST_KEYS, "row", "column"])
        .filter(~(F.col("is_guest") & F.col("other_is_guest")))
        .filter(F.least("remaining", "other_remaining") >= needed)
        .filter(~F.arrays_overlap("earlier", "other_earlier"))
    )


def _verify_pairs(pairs: DataFrame, sets: LookupTable, threshold: float) -> DataFrame:
    """The distinct pairs of different classes that reach the threshold, the lesser first, with their `likeness`."""
    ends = ("class_id", "other_class_id")
    ordered = pairs.filter("class_id != other_class_id").select(
        F.greatest(*ends), F.least(*ends)
    )
    halves = sets.join(
        stage_to_parquet(ordered.toDF("class_id", "lesser").distinct(), "pairs")
    )
    turned = halves.select("lesser", "class_id", "signatures").toDF(
        *ends, "other_signatures"
    )
    verdict = likeness(F.col("signatures"), F.col("other_signatures"), threshold)
    # A plain filter would be pushed into the join, and the sets intersected once more for the output.
    reached = F.explode(F.array_remove(F.array(verdict), 0.0))
    return sets.join(turned).select(*ends, reached.alias("likeness"))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once. Named inside a lambda, it would be computed for every element."""
    return F.transform(F.array(value), lambda computed: use(computed))[0]
