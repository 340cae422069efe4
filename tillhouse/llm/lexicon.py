"""Extract words and stems, and mine a toxicity lexicon from labelled documents.

A hand-written word list covers one language and misses new slang. A few labelled documents are
enough to extend it to the languages of the target corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.arrays import owners, sorted_distinct, split_words
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.tasks import broadcast_if_small, map_batches
from tillhouse.session import materialize

STEM_LENGTHS = (4, 5, 6, 7)
PUNCTUATION = "!\"'(),-.:;?[]{}¡«»¿–—‘’“”„…"
MIN_DOCUMENTS = 3
MIN_PRECISION = 0.5
TERMS_PER_DOCUMENT = 3
DUPLICATE_GROUP_WEIGHT = 2
# A term's ``doubt`` (1 - smoothed precision) may be at most DOUBT_RATIO times that of the best term
# in the same text, or SLIGHT_DOUBT, whichever is greater.
DOUBT_RATIO, SLIGHT_DOUBT = 2.5, 0.05


class BagOfWords:
    """Word counts per text, with words lowercased and stripped of surrounding punctuation.

    ``document``, ``word`` and ``count`` form a sparse document-term matrix over ``vocabulary``.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens, offsets = split_words(texts)
        encoded = pc.utf8_trim(
            pc.utf8_lower(tokens.dictionary), PUNCTUATION
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()[tokens.indices.to_numpy()]
        pairs, self.count = np.unique(
            owners(offsets) << 32 | word_ids, return_counts=True
        )
        self.document = pairs >> 32
        self.word = pairs & 0xFFFFFFFF
        self.vocabulary = encoded.dictionary
        self.lengths = np.diff(offsets)

    def terms(self) -> list[pa.Array]:
        """Return the vocabulary and one ``stem*`` array per length (null if a word is too short)."""
        words = self.vocabulary
        lengths = pc.utf8_length(self.vocabulary)
        return [words] + [
            pc.if_else(
                pc.greater(lengths, stem_length),
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
                ),
                None,
            )
            for stem_length in STEM_LENGTHS
        ]

    def ranks_in(self, lexicon: Sequence[str]) -> np.ndarray:
        """Return each vocabulary word's first matching index in ``lexicon``, or ``len(lexicon)``."""
        lexicon_array = pa.array(lexicon, pa.string())
        forms = (
            self.terms()
            if any(term.endswith("*") for term in lexicon)
            else [self.vocabulary]
        )
        ranks = [
            pc.index_in(form, value_set=lexicon_array).fill_null(len(lexicon))
            for form in forms
        ]
        return np.minimum.reduce([rank.to_numpy() for rank in ranks])


def mine_lexicon(labelled_docs: DataFrame) -> list[str]:
    """Return the words and stems that predict ``label`` 1, highest smoothed precision first.

    Duplicates of a toxic text would make its ordinary words look predictive. A group of exact and
    near duplicates therefore counts as one source of a term, and as at most two texts in its
    precision. Each toxic text selects only a few terms whose precision is close to that of its best
    term, and a term must be selected by two sources. Only those terms are collected to the driver.
    """
    texts = labelled_docs.join(_find_duplicate_groups(labelled_docs), "doc_id", "left")
    texts = texts.select("doc_id", "text", "label", "copy_group")
    toxic_texts = texts.where("label = 1").withColumn(
        "endorser", coalesce("copy_group", "doc_id")
    )
    top_terms = F.slice(sort_array(collect_set("rank")), 1, TERMS_PER_DOCUMENT)
    max_error_rate = greatest(DOUBT_RATIO * col("surest")[0].doubt, lit(SLIGHT_DOUBT))
    selected_terms = (
        map_batches(
            toxic_texts,
            _explode_terms,
            "doc_id long, endorser long, word long, term string",
        )
        .join(_rank_candidate_terms(texts), "term")
        .groupBy("doc_id", "endorser", "word")
        .agg(F.min("rank").alias("rank"))
        .groupBy("doc_id", "endorser")
        .agg(top_terms.alias("surest"))
        .withColumn("rank", explode("surest"))
        .where(col("rank.doubt") <= max_error_rate)
        .groupBy("rank")
        .agg((F.min("endorser") < F.max("endorser")).alias("seconded"))
        .where("seconded")
    )
    return [rank.term for rank in sorted(row.rank for row in selected_terms.collect())]


def _find_duplicate_groups(texts: DataFrame) -> DataFrame:
    """Map each text with an exact or near duplicate to ``copy_group``, its group's smallest id."""
    duplicates = find_near_duplicates(texts).where("NOT kept")
    members = explode(array("doc_id", "component_id")).alias("doc_id")
    groups = duplicates.select(
        members, col("component_id").alias("copy_group")
    ).distinct()
    return broadcast_if_small(materialize(groups, "copy-groups"))


def _rank_candidate_terms(texts: DataFrame) -> DataFrame:
    """Return terms found mostly in toxic texts, with a ``rank`` that sorts most precise first."""
    schema = "term string, copy_group long, label int, texts long"
    non_duplicate_count = when(col("copy_group").isNull(), F.sum("texts"))
    weight = non_duplicate_count.otherwise(
        least(F.sum("texts"), lit(DUPLICATE_GROUP_WEIGHT))
    )
    precision = expr("toxic / (documents + 2)")
    rank = struct(
        (1 - precision).alias("doubt"), (-length("term")).alias("brevity"), "term"
    )
    candidates = (
        map_batches(texts, _count_terms, schema)
        .groupBy("term", "copy_group", "label")
        .agg(non_duplicate_count.otherwise(1).alias("sources"), weight.alias("weight"))
        .groupBy("term")
        .agg(
            F.sum(expr("label * sources")).alias("toxic_sources"),
            F.sum(expr("label * weight")).alias("toxic"),
            F.sum("weight").alias("documents"),
        )
        .where((col("toxic_sources") >= MIN_DOCUMENTS) & (precision >= MIN_PRECISION))
        .select("term", rank.alias("rank"))
    )
    return broadcast_if_small(materialize(candidates, "candidate-terms"))


def _count_terms(batch: pa.RecordBatch) -> Sequence:
    """Compute each term's document frequency by label and (nullable) duplicate group."""
    bag = BagOfWords(batch["text"])
    groups = batch["copy_group"].dictionary_encode(null_encoding="encode")
    group_label_keys = (
        groups.indices.to_numpy().astype(np.int64) << 1 | batch["label"].to_numpy()
    )
    term_chunks, key_chunks, count_chunks = [], [], []
    for form in bag.terms():
        encoded = form.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy()[bag.word]
        pairs = sorted_distinct((bag.document << 32 | term_ids)[term_ids >= 0])
        pairs, counts = np.unique(
            group_label_keys[pairs >> 32] << 32 | pairs & 0xFFFFFFFF, return_counts=True
        )
        term_chunks.append(encoded.dictionary.take(pairs & 0xFFFFFFFF))
        key_chunks.append(pairs >> 32)
        count_chunks.append(counts)
    keys = np.concatenate(key_chunks)
    counts = np.concatenate(count_chunks)
    return (
        pa.concat_arrays(term_chunks),
        groups.dictionary.take(keys >> 1),
        keys & 1,
        counts,
    )


def _explode_terms(batch: pa.RecordBatch) -> Sequence:
    """Emit one row per form (full word or stem) of each distinct word in each text."""
    bag = BagOfWords(batch["text"])
    terms = pa.concat_arrays([form.take(bag.word) for form in bag.terms()])
    row_indices = np.flatnonzero(terms.is_valid().to_numpy(zero_copy_only=False)) % len(
        bag.word
    )
    source_docs = batch.select(["doc_id", "endorser"]).take(bag.document[row_indices])
    return *source_docs.columns, bag.word[row_indices], terms.drop_null()
