"""SentencePiece encoding as a shortest path through weighted transducers.

Three machines are compiled from a model: the normaliser (a space becomes the
space sign, a text gets one in front), the pieces (one arc per piece, and
one per byte of characters that no piece covers), and an acceptor of adjacent
pieces. Composed with a text they give a lattice whose cheapest path in the
tropical semiring is the encoding.

Merge models (BPE) put their rules into the last machine: two neighbours cost
nothing if merging their joint characters gives back just these two, else they
are forbidden. Exactly one path through the lattice is then free. The search goes
along free arcs only, longest first, so the first path that reaches the end is
the cheapest; arcs that lead nowhere are remembered and never taken twice.
"""

from __future__ import annotations

import functools
import re
from array import array

SPACE = "▁"
FORBIDDEN = float("inf")
#: A path never crosses from a character to a space sign within one piece, so texts fall into these parts.
PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: How many words and pairs of pieces a process remembers.
CACHED_WORDS = 1 << 17
CACHED_PAIRS = 1 << 18
#: Pieces up to this length are found by a lookup of the next characters alone.
ARC_KEY = 4


class PieceTransducer:
    """Encoder and decoder of one merge model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kind = spec.normalizer_spec, spec.trainer_spec
        if kind.model_type != kind.BPE or not kind.byte_fallback or rules.precompiled_charsmap \
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only merge models with byte fallback and plain normalisation are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        normal = [(k, p) for k, p in enumerate(spec.pieces) if p.type in (p.NORMAL, p.USER_DEFINED)]
        self.ids = {p.piece: k for k, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.byte_ids = {int(p.piece[3:5], 16): k for k, p in enumerate(spec.pieces) if p.type == p.BYTE}
        self.arcs = self._arcs()
        self.output = [p.piece.replace(SPACE, " ").encode() if p.type in (p.NORMAL, p.USER_DEFINED) else b""
                       for p in spec.pieces]
        for value, k in self.byte_ids.items():
            self.output[k] = bytes([value])
        self.merges = functools.lru_cache(None)(self._merges)
        self.pair_cost = functools.lru_cache(CACHED_PAIRS)(self._pair_cost)
        self.part_ids = lambda part: array("i", self.shortest_path(part)).tobytes()
        #: Ids of words after a single space. Words recur, so the latest are remembered.
        self.word_ids = functools.lru_cache(CACHED_WORDS)(lambda word: self.part_ids(SPACE + word))

    def _arcs(self) -> dict[str, tuple[str, ...]]:
        """Pieces that may stand where a text goes on with some `ARC_KEY` characters, longest first. Shorter
        keys serve ends of texts and characters that begin no longer piece."""
        longer: dict[str, list[str]] = {}
        for piece in self.ids:
            for size in range(2, ARC_KEY):
                longer.setdefault(piece[:size], [])
            longer.setdefault(piece[:ARC_KEY], []).extend([piece] if len(piece) > ARC_KEY else [])
        return {start: (*sorted(pieces, key=len, reverse=True),
                        *(start[:k] for k in range(len(start), 0, -1) if start[:k] in self.ids))
                for start, pieces in longer.items()}

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """How the characters of a piece merge into it: before each merge its score and the first and
        last symbol; at the end a step without a score."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            score, at = max((self.scores.get(a + b, -FORBIDDEN), -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if score == -FORBIDDEN:
                break
            steps.append((score, symbols[0], symbols[-1]))
            symbols[-at:-at + 2] = [symbols[-at] + symbols[-at + 1]]
        return [*steps, (-FORBIDDEN, symbols[0], symbols[-1])]

    def _pair_cost(self, left: str, right: str) -> float:
        """0 if merging the characters of both leaves just these two neighbours, else forbidden.

        The best merge comes first, so the merges inside either piece interleave by score; the pair is
        forbidden if a merge across the border is better than all others at any time."""
        own, other, scores = self.merges(left), self.merges(right), self.scores
        i = j = 0
        while True:
            (a, _, end), (b, start, _) = own[i], other[j]
            across = scores.get(end + start)
            if across is not None and across > a and across >= b:
                return FORBIDDEN
            if a == b == -FORBIDDEN:
                return 0.0
            if a >= b:
                i += 1
            else:
                j += 1

    def shortest_path(self, part: str) -> list[int]:
        """Piece ids of the cheapest path through the lattice of one part."""
        ids, arcs, pair_cost, size = self.ids, self.arcs, self.pair_cost, len(part)
        path: list[str] = []
        dead: set[tuple[int, str]] = set()
        at, last = 0, None                        # last: the piece before; None after bytes and at the start
        below = size + 1                          # only pieces shorter than this are still to be tried here
        while at < size:
            for piece in arcs.get(part[at:at + ARC_KEY]) or arcs.get(part[at:at + 3]) or arcs.get(part[at:at + 2]) \
                    or ((part[at],) if part[at] in ids else ()):
                if (len(piece) <= ARC_KEY or part.startswith(piece, at)) \
                        and (not dead or len(piece) < below and (at, piece) not in dead) \
                        and (last is None or not pair_cost(last, piece)):
                    last = piece
                    break
            else:
                if part[at] not in ids:           # byte fallback: the character passes as bytes
                    piece, last = part[at], None
                else:                             # no free arc: give back the last one
                    piece = path.pop()
                    at -= len(piece)
                    dead.add((at, piece))
                    last = path[-1] if path and path[-1] in ids else None
                    below = len(piece)
                    continue
            path.append(piece)
            at += len(piece)
            below = size + 1
        try:
            return [ids[piece] for piece in path]
        except KeyError:
            return [k for piece in path for k in ([ids[piece]] if piece in ids else map(self.byte_ids.get, piece.encode()))]

    def encode(self, text: str) -> bytes:
        """Ids as native 32-bit integers."""
        if not text:
            return b""
        if "  " in text or SPACE in text or text[0] == " " or not self.prefix:
            return b"".join(map(self.part_ids, PART.findall(self.prefix + text.replace(" ", SPACE))))
        return b"".join(map(self.word_ids, text.split(" ")))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ") if self.prefix else text
