"""The toxicity network: what it makes of words and characters, its windows, and one step of training."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wickmill.llm import gru
from wickmill.llm.batches import (
    sliding_uint64,
    lengths_to_offsets,
    segment_ids_and_positions,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
_NGRAM_BYTE_RANGE = (3, 5)
_EMBEDDING_SIZE = 8
_STATE_SIZE = 12
_WINDOW_BATCH_SIZE = 512
_WORD_DROPOUT = 0.1
_ASCII_PUNCTUATION_AS_SPACE = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
)
_OTHER_PUNCTUATION = re.compile("[\x80-\xbf\u2000-\u206f\u3000-\u303f]")


class TokenizedTexts:
    """The lower-cased words of some texts, as ``codes`` of distinct words. A text without words has one empty word.

    Distinct word ``i`` has the hash ``keys[i]``, and the rows ``gram_offsets[i]`` up to ``gram_offsets[i + 1]``
    of ``grams``: the character n-grams that start at each of its bytes, with a space on either side.
    """

    def __init__(self, texts: list[bytes]):
        lowered = (
            _OTHER_PUNCTUATION.sub(" ", text.decode(errors="replace").lower()).encode()
            for text in texts
        )
        cleaned = [
            text.translate(_ASCII_PUNCTUATION_AS_SPACE).strip() for text in lowered
        ]
        split = pc.ascii_split_whitespace(pa.array(cleaned, pa.large_string()))
        encoded = split.flatten().dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        self.codes = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(split.value_lengths().to_numpy())
        self.keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        ).view(np.int64)

        starts = pc.binary_length(encoded.dictionary).to_numpy() + 1
        word, place = segment_ids_and_positions(starts)
        spelled = sliding_uint64(b" %b " % b" ".join(distinct))[:-1].view(np.int64)
        room = starts[word] + 1 - place
        self.grams = np.column_stack(
            [
                spelled & (1 << 8 * np.minimum(room, size)) - 1
                for size in _NGRAM_BYTE_RANGE
            ]
        )
        self.gram_offsets = lengths_to_offsets(starts)

    def gram_rows(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows of ``grams`` of some distinct words, and for each the index of its word in ``codes``."""
        word, place = segment_ids_and_positions(
            self.gram_offsets[codes + 1] - self.gram_offsets[codes]
        )
        return self.gram_offsets[codes[word]] + place, word

    def features_of(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct word keys and the distinct n-grams of one text."""
        codes = np.unique(self.codes[self.offsets[text] : self.offsets[text + 1]])
        return (
            self.keys[codes],
            pc.unique(self.grams[self.gram_rows(codes)[0]].ravel()).to_numpy(),
        )


class Embedding:
    """A vector for each known key, and a last one for all others. Their first feature starts from the ``evidence``."""

    def __init__(
        self, keys: np.ndarray, evidence: np.ndarray, chance: np.random.Generator
    ):
        self._keys = keys
        self.vectors = chance.normal(0, 0.01, (len(keys) + 1, _EMBEDDING_SIZE)).astype(
            np.float32
        )
        self.vectors[:-1, 0] += evidence

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        rows = pc.index_in(keys.ravel(), pa.array(self._keys)).fill_null(
            len(self._keys)
        )
        return rows.to_numpy().reshape(keys.shape)


class _ModelInputs(NamedTuple):
    """Texts as the network sees them: a vector for each distinct word, and windows over their words."""

    words: TokenizedTexts
    word_rows: np.ndarray
    gram_rows: np.ndarray
    vectors: np.ndarray
    window_starts: np.ndarray
    window_ends: np.ndarray
    first_windows: np.ndarray

    def windows(self, chosen: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The codes (step, window) of some windows, and which are present. Padding has the code of a zero vector."""
        positions = self.window_starts[chosen] + np.arange(WINDOW_WORDS)[:, None]
        present = positions < self.window_ends[chosen]
        return (
            np.where(
                present,
                self.words.codes.take(positions, mode="clip"),
                len(self.vectors) - 1,
            ),
            present,
        )


class ToxicityModel:
    """Scores every overlapping window of a text, and the text by its worst window.

    A word enters as its own embedding beside the maximum of the embeddings of its character n-grams, so that
    unseen inflections and misspellings of an insult still count.
    """

    def __init__(
        self,
        word_embedding: Embedding,
        gram_embedding: Embedding,
        chance: np.random.Generator,
    ):
        self._words = word_embedding
        self._grams = gram_embedding
        self.weights = gru.init_weights(2 * _EMBEDDING_SIZE, _STATE_SIZE, chance)
        # Only a text's worst window learns, so from the start a few units pass the evidence on to find it.
        self.weights["input"][:, -3:, [0, _EMBEDDING_SIZE]] = 0.3
        for name in ("attention", "output"):
            self.weights[name].reshape(2, -1)[:, -3:] = 1.5
        self.weights["offset"][:] = -3

    def _inputs(
        self, texts: list[bytes], chance: np.random.Generator | None = None
    ) -> _ModelInputs:
        words = TokenizedTexts(texts)
        if chance:
            words.keys[chance.random(len(words.keys)) < _WORD_DROPOUT] = 0
        word_rows = self._words.rows_of(words.keys)
        gram_rows = self._grams.rows_of(words.grams)
        firsts = words.gram_offsets[:-1] * len(_NGRAM_BYTE_RANGE)
        spelling = [
            np.maximum.reduceat(feature.take(gram_rows.ravel()), firsts)
            for feature in self._grams.vectors.T
        ]
        vectors = np.pad(
            np.column_stack([self._words.vectors[word_rows], *spelling]),
            [(0, 1), (0, 0)],
        )
        last_starts = np.maximum(np.diff(words.offsets) - WINDOW_WORDS, 0)
        counts = -(-last_starts // WINDOW_STRIDE) + 1
        text, place = segment_ids_and_positions(counts)
        starts = words.offsets[text] + np.minimum(
            place * WINDOW_STRIDE, last_starts[text]
        )
        return _ModelInputs(
            words,
            word_rows,
            gram_rows,
            vectors,
            starts,
            words.offsets[text + 1],
            lengths_to_offsets(counts)[:-1],
        )

    def _window_logits(self, inputs: _ModelInputs) -> np.ndarray:
        logits = []
        for first in range(0, len(inputs.window_starts), _WINDOW_BATCH_SIZE):
            codes, present = inputs.windows(slice(first, first + _WINDOW_BATCH_SIZE))
            logits.append(
                gru.ForwardPass(
                    self.weights, inputs.vectors.take(codes, axis=0), present
                ).logits
            )
        return np.concatenate(logits)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the probability that it is toxic, and the number of the first word of its worst window."""
        inputs = self._inputs(texts)
        logits = self._window_logits(inputs)
        worst = _argmax_window_per_text(logits, inputs.first_windows)
        return (
            gru.sigmoid(logits[worst].astype(np.float64)),
            inputs.window_starts[worst] - inputs.words.offsets[:-1],
        )

    def learn(
        self,
        texts: list[bytes],
        toxic: np.ndarray,
        embedding_rate: float,
        chance: np.random.Generator,
    ) -> gru.Weights:
        """Take a step of gradient descent on the embeddings, and return the loss's gradients by ``weights``.

        Both classes weigh the same, however many of the texts each has. A training text has itself added to the
        evidence of its words, as no new text will have, so some words are shown as unknown.
        """
        shares = 0.5 / np.where(toxic, toxic.sum(), len(toxic) - toxic.sum())
        inputs = self._inputs(texts, chance)
        codes, present = inputs.windows(
            _argmax_window_per_text(self._window_logits(inputs), inputs.first_windows)
        )
        worst = gru.ForwardPass(
            self.weights, inputs.vectors[codes], present, for_training=True
        )
        gradients, by_inputs = worst.gradients(
            (gru.sigmoid(worst.logits) - toxic) * shares
        )
        codes, (word_steps, gram_steps) = codes[present], np.split(
            embedding_rate * by_inputs[present], 2, axis=1
        )
        np.subtract.at(self._words.vectors, inputs.word_rows[codes], word_steps)
        places, word = inputs.words.gram_rows(codes)
        rows = inputs.gram_rows[places]
        is_maximum = (
            self._grams.vectors[rows]
            == inputs.vectors[codes[word], None, _EMBEDDING_SIZE:]
        )
        ties = np.add.reduceat(
            is_maximum.sum(axis=1), np.flatnonzero(np.diff(word, prepend=-1))
        )
        np.subtract.at(
            self._grams.vectors,
            rows,
            is_maximum * (gram_steps / ties).astype(np.float32)[word, None],
        )
        return gradients


def _argmax_window_per_text(
    logits: np.ndarray, first_windows: np.ndarray
) -> np.ndarray:
    return first_windows + [own.argmax() for own in np.split(logits, first_windows[1:])]
