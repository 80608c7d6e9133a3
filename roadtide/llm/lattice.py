"""Subword segmentation lattices and the forward-backward algorithm."""

import base64
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from roadtide.llm.arrays import to_byte_buffer, offsets_to_segment_ids, run_offsets


class Vocabulary:
    """A trie of byte-level subword pieces. Every single byte is included, so any word can be segmented."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
            )
        )
        prefixes = dict.fromkeys(
            [
                *self.pieces,
                *(piece[:n] for piece in self.pieces for n in range(1, len(piece))),
            ]
        )
        # Pieces are numbered first, so their node ids match their piece ids. The root is node -1.
        node_ids = {b"": -1} | {
            prefix: node_id for node_id, prefix in enumerate(prefixes)
        }
        self.steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Read a tiktoken file, which has a Base64 piece and its rank on each line."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )


class Lattice:
    """A segmentation graph per word, with a node at each byte boundary and an edge for each matching piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = to_byte_buffer(words)
        word_ids = offsets_to_segment_ids(offsets)
        start = np.arange(len(data))
        trie_nodes = data.astype(np.int64)
        length = 1
        edges = []
        remaining_bytes = offsets[1:][word_ids] - start
        while len(start):
            is_piece = trie_nodes < len(vocabulary.pieces)
            edges.append(
                (start[is_piece], start[is_piece] + length, trie_nodes[is_piece])
            )
            can_extend = remaining_bytes[start] > length
            start = start[can_extend]
            trie_nodes = vocabulary.steps.get_indexer(
                trie_nodes[can_extend] * 256 + data[start + length]
            )
            start = start[trie_nodes >= 0]
            trie_nodes = trie_nodes[trie_nodes >= 0]
            length = length + 1

        start, end, self.piece = map(np.concatenate, zip(*edges))
        self.word = word_ids[start]
        self.source, self.target = start + self.word, end + self.word
        node_offsets = offsets + np.arange(len(offsets))
        self.first = node_offsets[:-1]
        self.last = node_offsets[1:] - 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations. The input may have one column per model."""
        return self._forward(log_probabilities)[self.last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their posterior probability."""
        forward = self._forward(log_probabilities)
        backward = self._sweep(
            log_probabilities,
            self.target,
            self.source,
            self.last[self.word] - self.source,
        )
        edge_scores = (
            forward[self.source] + log_probabilities[self.piece] + backward[self.target]
        )
        posterior = np.exp(edge_scores - forward[self.last][self.word])
        return np.bincount(
            self.piece, posterior * word_counts[self.word], len(log_probabilities)
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probabilities,
            self.source,
            self.target,
            self.target - self.first[self.word],
        )

    def _sweep(
        self,
        log_probabilities: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total path probability into each node, one depth at a time, vectorised across words."""
        order = np.argsort(depth << 32 | target, kind="stable")
        source = source[order]
        target = target[order]
        piece_ids = self.piece[order]
        edge_offsets = run_offsets(target)
        target = target[edge_offsets[:-1]]
        depth = depth[order[edge_offsets[:-1]]]
        node_scores = np.zeros((self.last[-1] + 1, *log_probabilities.shape[1:]))
        for start, stop in pairwise(run_offsets(depth).tolist()):
            edge_slice = slice(edge_offsets[start], edge_offsets[stop])
            path_scores = node_scores.take(
                source[edge_slice], axis=0
            ) + log_probabilities.take(piece_ids[edge_slice], axis=0)
            node_scores[target[start:stop]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:stop] - edge_offsets[start]
            )
        return node_scores
