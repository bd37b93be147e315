"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates collapse into one node. PartEnum signatures generate candidates with no false
negatives, and every candidate is then verified against its full shingle set. Texts and shingles are
identified by 64-bit hashes. Only candidate texts are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from farefolio.llm.arrays import find_in_sorted, to_list_column, runs
from farefolio.llm.collisions import (
    CROWD,
    shard_count,
    find_shared_signatures,
    truncate_signatures,
)
from farefolio.llm.documents import DOCUMENT_KEY, with_document_key
from farefolio.llm.groups import join_lookup, with_group_totals
from farefolio.llm.linking import (
    Similarity,
    find_similarity_edges,
    cluster_candidates,
    count_neighbour_copies,
    with_texts,
)
from farefolio.llm.partenum import Signings
from farefolio.llm.tasks import Columns, map_slices
from farefolio.llm.words import SHINGLE_WORDS, HashSets, build_shingle_sets
from farefolio.operators.joins import split_by_bloom_filter
from farefolio.operators.top_k import first_per_group
from farefolio.workspace import checkpoint_to_parquet

THRESHOLD = 0.75


def similarity_classes(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and class size ``n_members`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of distinct shingles; a text shorter than one shingle counts as a single shingle. Two documents
    share an edge if their similarity is at least ``threshold``. A similarity class is a connected
    component, and ``component_id`` is its minimum id, including the document's own.

    A text that is null or has no words matches nothing, not even identical texts. Duplicate rows
    share a class. Rows with a null id match like any other, and a class containing only such rows
    has a null id.
    """
    classes = _compute_classes(
        with_document_key(documents), Similarity.of(threshold, shingle_words)
    )
    return classes.select("doc_id", "n_shingles", "component_id", "n_members")


def similar_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return every similar pair of distinct texts as their minimum ids, ``left_id <= right_id``.

    Similarity is defined as in ``similarity_classes``. A cluster of n near-duplicates produces up
    to n * (n - 1) / 2 pairs, so prefer the classes unless the pairs themselves are needed.
    """
    similarity = Similarity.of(threshold, shingle_words)
    profile, candidates = _find_candidates(with_document_key(documents), similarity)
    min_ids = profile.groupBy("node").agg(F.min("doc_id"))
    edges = find_similarity_edges(candidates, similarity)
    edges = join_lookup(edges, min_ids.toDF("left", "one"), "left", ["right"])
    edges = join_lookup(edges, min_ids.toDF("right", "other"), "right", ["left"])
    ids = array_sort(array("one", "other"))
    return edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"))


def count_similar_documents(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``representative_id``, ``component_id`` and ``n_links`` per row.

    Similarity and classes are defined as in ``similarity_classes``. The representative is the
    minimum id with the same text, and identifies the row in ``similar_pairs``. ``n_links`` counts
    all other similar rows, including identical texts and duplicate rows. A text without words has
    no matches and is its own representative.

    Exact duplicates are counted without generating pairs. The distinct texts of a class are
    compared pairwise, which takes time quadratic in their number.
    """
    classes = similarity_classes_with_counts(documents, threshold, shingle_words)
    return classes.select("doc_id", "representative_id", "component_id", "n_links")


def similarity_classes_with_counts(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Compute the columns of ``similarity_classes`` and ``count_similar_documents`` in one join."""
    similarity = Similarity.of(threshold, shingle_words)
    profile, candidates = _find_candidates(with_document_key(documents), similarity)
    components = cluster_candidates(candidates, similarity)
    text_counts = (
        profile.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )
    members = components.join(text_counts.select("node", "copies"), "node")
    degrees = checkpoint_to_parquet(
        count_neighbour_copies(members, candidates, similarity)
        .unionByName(text_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("first_id").alias("first_id"), (F.sum("copies") - 1).alias("n_links")
        )
    )
    return join_lookup(
        _with_classes(profile, components), degrees, "node", ["sort_id"]
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("first_id", "doc_id").alias("representative_id"),
        "component_id",
        "n_members",
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate to one row per class of ``similarity_classes``, keeping the first document."""
    keyed_docs = with_document_key(documents)
    classes = _compute_classes(keyed_docs, Similarity.of(threshold, shingle_words))
    duplicates = classes.filter("n_members > 1").withColumnRenamed("node", "text_id")
    is_first = (col("sort_id") == col("first.sort_id")) & (
        col("text_id") == col("first.node")
    )
    keep_flags = checkpoint_to_parquet(
        duplicates.select(*DOCUMENT_KEY, is_first.alias("stays")).distinct()
    )
    possible_duplicates, singletons = split_by_bloom_filter(
        keyed_docs.select(*DOCUMENT_KEY, "row"), keep_flags, DOCUMENT_KEY
    )
    deduplicated = first_per_group(
        possible_duplicates, DOCUMENT_KEY, [xxhash64(to_json("row"))]
    )
    retained = deduplicated.join(
        keep_flags.filter("NOT stays"), list(DOCUMENT_KEY), "anti"
    )
    return singletons.unionByName(retained).select("row.*")


def _compute_classes(keyed_docs: DataFrame, similarity: Similarity) -> DataFrame:
    profile, candidates = _find_candidates(keyed_docs, similarity)
    return _with_classes(profile, cluster_candidates(candidates, similarity))


def _with_classes(profile: DataFrame, components: DataFrame) -> DataFrame:
    """Add the minimum id, ``first`` document and size of its class to each profile row."""
    with_components = join_lookup(profile, components, "node", ["sort_id"])
    empty_text_class = when(col("n_shingles") == 0, xxhash64("sort_id", "node"))
    return with_group_totals(
        with_components.withColumn(
            "class", coalesce(empty_text_class, "component", "node")
        ),
        "class",
        ["sort_id", "node"],
        component_id=F.min("doc_id"),
        first=F.min(struct("sort_id", "node")),
        n_members=count("*"),
    )


def _find_candidates(
    keyed_docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return a compact profile of every row, and the candidate texts with their buckets."""
    texts = keyed_docs.select("doc_id", "sort_id", col("text_id").alias("node"), "text")
    profile = checkpoint_to_parquet(_profile_texts(texts, similarity))
    (total_shingles,) = profile.agg(F.sum("n_shingles")).first()
    num_shards = shard_count(total_shingles or 0)

    def compute_signatures(column: pa.Array) -> HashSets:
        signings = Signings.of(
            build_shingle_sets(column, similarity.shingle_words), similarity
        )
        signatures, signing_idx = signings.used()
        return HashSets(
            signatures, np.bincount(signings.row[signing_idx], minlength=len(column))
        )

    # A text's unique signatures give a lower bound on its distance to any other text, and each
    # shared one lowers it by at most one. If it still rules out a match, the text is not reread.
    colliding_texts = checkpoint_to_parquet(
        find_shared_signatures(texts, compute_signatures, num_shards)
        .unionByName(
            profile.select("node", "spare").distinct(), allowMissingColumns=True
        )
        .repartition("node")
        .groupBy("node")
        .agg(
            F.max("spare").alias("spare"),
            *(
                collect_list(name).alias(name)
                for name in ("signature", "holders", "bucket")
            ),
        )
        .filter(size("signature") >= col("spare"))
    )
    colliding_texts = with_texts(colliding_texts, texts.select("node", "text"))
    return profile, checkpoint_to_parquet(
        _assign_candidate_buckets(colliding_texts, similarity, num_shards)
    )


def _profile_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def kernel(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        signings = Signings.of(shingle_sets, similarity)
        min_slack = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(min_slack, signings.row, signings.spare())
        ids = {name: batch[name] for name in ("doc_id", "sort_id", "node")}
        return {**ids, "n_shingles": shingle_sets.sizes, "spare": min_slack}

    schema = (
        "doc_id bigint, sort_id bigint, node bigint, n_shingles bigint, spare bigint"
    )
    return map_slices(texts, kernel, schema)


def _assign_candidate_buckets(
    colliding_texts: DataFrame, similarity: Similarity, num_shards: int
) -> DataFrame:
    """Assign ``buckets`` from each text's selected shared signatures, dropping texts with none."""

    def kernel(batch: pa.RecordBatch) -> Columns:
        signings = Signings.of(
            build_shingle_sets(batch["text"], similarity.shingle_words), similarity
        )
        signatures, signing_idx = signings.used()
        shared_signatures, first_idx = np.unique(
            batch["signature"].flatten(), return_index=True
        )
        positions = find_in_sorted(
            shared_signatures, truncate_signatures(signatures, num_shards)
        )
        frequencies = np.append(batch["holders"].flatten().take(first_idx), 1)[
            positions
        ]
        buckets = np.append(batch["bucket"].flatten().take(first_idx), 0)[positions]
        selected = signings.offered(frequencies, buckets * (frequencies < CROWD))
        selected = selected[frequencies[selected] > 1]

        # Sets with too few signatures to guarantee a collision fall back to one bucket per band.
        needs_fallback = signings.spare() <= 0
        rows = np.concatenate(
            [signings.row[signing_idx[selected]], signings.row[needs_fallback]]
        )
        buckets = np.concatenate([buckets[selected], -signings.band[needs_fallback]])
        order = np.lexsort((buckets, rows))
        order = order[runs(rows[order], buckets[order])[0]]
        bucket_lists = to_list_column(
            buckets[order], np.bincount(rows[order], minlength=len(batch))
        )
        return {"node": batch["node"], "text": batch["text"], "buckets": bucket_lists}

    bucketed = map_slices(
        colliding_texts, kernel, "node bigint, text string, buckets array<bigint>"
    )
    return bucketed.filter(size("buckets") > 0)
