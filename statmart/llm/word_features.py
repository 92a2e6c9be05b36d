"""Binary bag-of-words features for linear classifiers.

A text has the feature ``fool`` if it contains that word (case-insensitive), and ``foo*`` if it contains a word
with that prefix. It also has ``fool+`` or ``foo*+`` if the matching words are frequent in the text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statmart.llm.batches import list_array, sizes_to_offsets
from statmart.llm.words import split_on_whitespace

STEM, FREQUENT = "*", "+"
STEM_LENGTHS = range(3, 10)
# A term is frequent if it occurs at least twice, and at least once per this many words.
FREQUENT_INVERSE_RATE = 250


def extract_features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the feature names and the sorted indices of each text's active features.

    Features are built from the words and stems in ``terms``, which defaults to all that occur in the texts.
    """
    tokens = split_on_whitespace(texts)
    extracted, token_ids = _extract_terms(tokens.distinct)
    terms = extracted.unique() if terms is None else terms
    term_ids = pc.index_in(extracted, terms)
    token_ids = token_ids.filter(term_ids.is_valid()).to_numpy()
    offsets = sizes_to_offsets(np.bincount(token_ids, minlength=len(tokens.distinct)))
    occurrences = tokens.concatenated(
        list_array(offsets, term_ids.drop_null().take(np.argsort(token_ids)))
    )

    # Pack the text index and term index into one int64, so a single sort counts the pairs.
    keys = (
        occurrences.value_parent_indices().to_numpy().astype(np.int64) << 32
        | occurrences.flatten().to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    is_frequent = (counts > 1) & (
        counts * FREQUENT_INVERSE_RATE >= np.diff(tokens.offsets)[keys >> 32]
    )
    keys = np.sort(np.concatenate([keys, keys[is_frequent] + len(terms)]))
    features = list_array(
        np.searchsorted(keys >> 32, np.arange(len(texts) + 1)), keys.astype(np.int32)
    )
    return (
        pa.concat_arrays([terms, pc.binary_join_element_wise(terms, FREQUENT, "")]),
        features,
    )


def extract_vocabulary_features(texts: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    """Return the vocabulary indices of each text's active features."""
    names, features = extract_features(
        texts, pc.utf8_rtrim(vocabulary, FREQUENT).unique()
    )
    indices = pc.index_in(names, vocabulary).take(features.values)
    valid_offsets = sizes_to_offsets(indices.is_valid().to_numpy(zero_copy_only=False))
    return list_array(valid_offsets[features.offsets.to_numpy()], indices.drop_null())


def is_redundant_stem(features: list[str], counts: list[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the stems that have the same counts as a stem that extends them by one character.

    Such a stem was only observed as a prefix of the longer one, so there is no evidence about other words
    with that prefix. For example, a weight on ``wor*`` learned from "worthless" would also penalise "world".
    """
    parts = (feature.partition(STEM) for feature in features)
    redundant = {
        (stem[:-1] + marker + suffix, count)
        for (stem, marker, suffix), count in zip(parts, counts)
        if marker
    }
    return np.array([pair in redundant for pair in zip(features, counts)], bool)


def _extract_terms(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the lowercase words and stems in the tokens, and the source token index of each."""
    split = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\p{L}\p{M}\p{N}]+")
    words = split.values
    parent_indices = split.value_parent_indices()
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    token_ids = [parent_indices.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        terms.append(
            pc.utf8_replace_slice(words.filter(lengths >= length), length, 2**31, STEM)
        )
        token_ids.append(parent_indices.filter(lengths >= length))
    return pa.concat_arrays(terms), pa.concat_arrays(token_ids)
