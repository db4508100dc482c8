"""Term counting with Arrow. Terms are lowercased words and their prefixes, which act as stems."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.llm.batches import lengths_to_offsets, rebatch_by_size, concat_ranges

# Prefix stems let one labelled example generalize to a word's other forms, in any language.
STEM_LENGTHS = (4, 5, 6)

# The zero-length stem, which matches every word.
WILDCARD_TERM = "*"


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and parallel arrays of row, term id and count, sorted by row and term id.

    If no ``vocabulary`` is given, it is built from all terms in the texts.
    """
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    words = word_lists.flatten()
    parent_indices = word_lists.value_parent_indices().to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(word_lengths > 0)]
    source_token_ids = [parent_indices[word_lengths > 0]]
    for length in (0, *STEM_LENGTHS):
        long_enough = word_lengths >= max(length, 1)
        stems = pc.utf8_slice_codeunits(words.filter(long_enough), 0, length)
        terms.append(
            pc.binary_join_element_wise(
                stems, *pa.array([WILDCARD_TERM, ""], stems.type)
            )
        )
        source_token_ids.append(parent_indices[long_enough])

    terms = pa.concat_arrays(terms)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids, source_token_ids = (
        term_ids[term_ids >= 0],
        np.concatenate(source_token_ids)[term_ids >= 0],
    )
    term_ids = term_ids[np.argsort(source_token_ids, kind="stable")]
    terms_per_token = np.bincount(source_token_ids, minlength=len(tokens.dictionary))

    token_ids = tokens.indices.to_numpy()
    rows = np.repeat(
        token_lists.value_parent_indices().to_numpy(), terms_per_token[token_ids]
    )
    pairs = (
        rows << 32
        | term_ids[
            concat_ranges(
                lengths_to_offsets(terms_per_token)[token_ids],
                terms_per_token[token_ids],
            )
        ]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return vocabulary, pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def term_counts(text: Column, vocabulary: list[str]) -> Column:
    """Return a struct of the vocabulary indices of a text's ``terms`` and their ``counts``."""

    @F.arrow_udf("terms array<int>, counts array<int>")
    def bag_of_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_size(batches):
            _, rows, *columns = count_terms(texts, pa.array(vocabulary, texts.type))
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in columns
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])

    return bag_of_terms(F.make_valid_utf8(text))
