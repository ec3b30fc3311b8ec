"""The pieces of a SentencePiece model, as bytes with probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import sentencepiece

_SPACE_MARK = "▁"
# Normalising models fold this text's ligature, drop its spare blanks or turn its tab into a space.
_LOSSLESS_PROBE = " ﬁ  a\tb "


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need of a model. Its size is that of the model, whatever the corpus."""

    # By piece id: the bytes that the piece stands for, and its natural log-probability.
    surfaces: list[bytes]
    log_probs: np.ndarray
    # By byte: the id of the piece that spells it where no other piece fits.
    byte_ids: np.ndarray
    # What the model puts before every text that isn't empty: a space or nothing.
    prefix: str
    # The trie of the surfaces. Entry i describes node i + 1: its parent * 256 + its byte, and its piece id or -1.
    trie_edges: np.ndarray
    trie_ids: np.ndarray


def load_vocabulary(model_path: str) -> Vocabulary:
    """Read a model file that has byte fallback and doesn't normalise. Only this process needs to see the file.

    A unigram model's scores are log-probabilities. A BPE model's are merge ranks, so its pieces get probabilities by
    Zipf's law from their order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if (
        not all(map(model.is_byte, byte_ids))
        or model.decode(model.encode(_LOSSLESS_PROBE)) != _LOSSLESS_PROBE
    ):
        raise ValueError(f"{model_path} can't encode every text without loss")

    ids = range(model.get_piece_size())
    not_text = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    ordinary = {
        piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
        for piece in ids
        if not any(is_special(piece) for is_special in not_text)
    }
    surfaces = ordinary | {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}

    scores = np.array([model.get_score(piece) for piece in ids])
    if (scores == scores.round()).all():
        zipf = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf / zipf.sum())
    prefix = " " if surfaces[model.encode("a")[0]].startswith(b" ") else ""
    return Vocabulary(
        [surfaces.get(piece, b"") for piece in ids],
        scores,
        np.array(byte_ids),
        prefix,
        *_trie(ordinary),
    )


def _trie(surfaces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    nodes: dict[int, int] = {}
    piece_at = {}
    for piece, surface in surfaces.items():
        node = 0
        for byte in surface:
            node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
        piece_at[node] = piece
    return np.array(list(nodes)), np.array(
        [piece_at.get(node, -1) for node in nodes.values()], np.int32
    )
