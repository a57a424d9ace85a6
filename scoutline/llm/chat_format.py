"""Recover the turns and roles of plain-text chat transcripts and render them canonically.

A hidden Markov model reads a transcript line by line. Its states are the roles, each either
opening a turn or continuing one; a line shows its speaker marker, whether a blank line stands
before it, its length and whether it asks something. The most likely path of states (Viterbi)
splits the transcript into turns. The model starts from plain assumptions and is fitted to a
sample of the transcripts by counting along their most likely paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: Speaker names that usually stand for a role.
MARKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "customer": "user", "me": "user", "prompt": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant",
    "agent": "assistant", "model": "assistant", "response": "assistant",
}
#: Most transcripts that the model is fitted to, picked by a hash of their ids, and how often.
MAX_SAMPLE, FIT_ROUNDS = 1_000, 3
#: How a turn is rendered.
TURN = "<|{role}|>\n{text}\n<|end|>"

_MARKER = re.compile(r"\s*[\[(<*#]*\s*([^\W\d_][\w' ]{0,24}?)\s*[\])>*]*\s*[:>]\s*(?=\S|$)")
#: Values of each feature: marker (a role, the first, second or a further unknown name, or none), blank line before, length, question.
_SIZES = (7, 2, 3, 2)
_NO_MARKER = 6


@dataclass
class Line:
    """A line with text: its features and the text after its speaker marker."""

    text: str
    spoken: str
    blank_before: int
    features: tuple[int, ...]


def read_lines(transcript: str | None) -> list[Line]:
    """The lines of a transcript that hold text, with their features."""
    names: dict[str, int] = {}
    found, blank = [], 0
    for text in (transcript or "").splitlines():
        if not text.strip():
            blank += 1
            continue
        m = _MARKER.match(text)
        name = m[1].strip().lower() if m else None
        if name is None:
            marker = _NO_MARKER
        elif name in MARKERS:
            marker = ROLES.index(MARKERS[name])
        else:
            marker = 3 + min(2, names.setdefault(name, len(names)))
        spoken = text[m.end():] if m else text
        size = 0 if len(spoken) < 60 else 1 if len(spoken) < 240 else 2
        found.append(Line(text, spoken, blank, (marker, int(blank > 0), size, int(spoken.rstrip().endswith("?")))))
        blank = 0
    return found


@dataclass
class TurnModel:
    """Log probabilities of the first state, of state changes and of each feature's values.

    States 0 to 2 open a turn of a role, states 3 to 5 continue it.
    """

    start: np.ndarray
    moves: np.ndarray
    shows: list[np.ndarray]

    def path(self, lines: list[Line]) -> tuple[np.ndarray, float]:
        """The most likely states of the lines, and their log probability."""
        x = np.array([ln.features for ln in lines])
        seen = sum(table[:, x[:, i]].T for i, table in enumerate(self.shows))
        best, back = self.start + seen[0], np.zeros((len(lines), 6), np.int64)
        for t in range(1, len(lines)):
            ways = best[:, None] + self.moves
            back[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + seen[t]
        states = np.empty(len(lines), np.int64)
        states[-1] = best.argmax()
        for t in range(len(lines) - 1, 0, -1):
            states[t - 1] = back[t, states[t]]
        return states, float(best.max())


def first_model() -> TurnModel:
    """Plain assumptions: markers open turns of their role, and user and assistant take turns."""
    start = np.array([0.3, 0.6, 0.1, 1e-6, 1e-6, 1e-6])
    moves = np.full((6, 6), 1e-6)
    follow = {0: (0.01, 0.9, 0.09), 1: (0.01, 0.04, 0.95), 2: (0.01, 0.95, 0.04)}
    for role, after in follow.items():
        for state in (role, role + 3):
            moves[state, :3] = np.array(after) * 0.5
            moves[state, role + 3] = 0.5
    marker = np.full((6, 7), 0.002)
    for role in range(3):
        marker[role, role] = 0.7
        marker[role, 3:6] = 0.06
        marker[role, _NO_MARKER] = 0.1
        marker[role + 3, 3:6] = 0.01
        marker[role + 3, _NO_MARKER] = 0.96
    marker[1, 3], marker[2, 4] = 0.1, 0.1
    blank = np.array([[0.4, 0.6]] * 3 + [[0.9, 0.1]] * 3)
    size = np.array([[0.3, 0.5, 0.2], [0.4, 0.4, 0.2], [0.2, 0.3, 0.5]] * 2)
    asks = np.array([[0.99, 0.01], [0.6, 0.4], [0.9, 0.1]] * 2)
    return TurnModel(np.log(start), np.log(moves), [np.log(t / t.sum(axis=1, keepdims=True)) for t in (marker, blank, size, asks)])


def fit(transcripts: list[str], rounds: int = FIT_ROUNDS, prior: float = 20.0) -> TurnModel:
    """Count states, changes and features along the most likely paths, ``rounds`` times.

    The first model counts as ``prior`` lines per state, so that a few transcripts can't undo it.
    Markers inside a turn keep their first probabilities, or one long turn could explain all lines.
    """
    first = model = first_model()
    read = [lines for t in transcripts if (lines := read_lines(t))]
    for _ in range(rounds if read else 0):
        start, moves = np.exp(first.start) * prior, np.exp(first.moves) * prior
        shows = [np.exp(t) * prior for t in first.shows]
        for lines in read:
            states, _ = model.path(lines)
            start[states[0]] += 1
            np.add.at(moves, (states[:-1], states[1:]), 1)
            for i, table in enumerate(shows):
                np.add.at(table, (states, [ln.features[i] for ln in lines]), 1)
        shows[0][3:] = np.exp(first.shows[0][3:])
        share = lambda t: np.log(t / t.sum(axis=-1, keepdims=True))
        model = TurnModel(share(start), share(moves), [share(t) for t in shows])
    return model


def turns(transcript: str | None, model: TurnModel) -> list[dict[str, str]]:
    """The transcript's turns in order, each with its role and its text without the marker."""
    lines = read_lines(transcript)
    if not lines:
        return []
    found: list[dict] = []
    for line, state in zip(lines, model.path(lines)[0]):
        if state < 3 or not found:
            found.append({"role": ROLES[state % 3], "text": line.spoken})
        else:
            found[-1]["text"] += "\n" * (1 + line.blank_before) + line.text
    return [t | {"text": t["text"].strip()} for t in found]


def format_transcripts(transcripts: DataFrame, id_col: str = "conv_id", text_col: str = "transcript") -> DataFrame:
    """``conv_id, n_turns, turns, rendered`` for every row of ``transcripts``.

    ``turns`` lists role and text; ``rendered`` writes each as ``TURN``, one after another. A
    transcript that is NULL or has no text has no turns and renders as ''. Repeated rows are
    rendered one by one.
    """
    own = transcripts.select(F.col(id_col).alias("conv_id"), F.col(text_col).alias("transcript"))
    sample = own.filter("transcript IS NOT NULL").orderBy(F.xxhash64("conv_id"), "conv_id").limit(MAX_SAMPLE)
    shared = own.sparkSession.sparkContext.broadcast(fit([r["transcript"] for r in sample.collect()]))
    kind = own.schema["conv_id"].dataType.simpleString()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [turns(t, shared.value) for t in batch.column("transcript").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array([len(t) for t in found], pa.int64()),
                pa.array(found, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(["\n".join(TURN.format(**x) for x in t) for t in found], pa.string()),
            ], ["conv_id", "n_turns", "turns", "rendered"])

    return own.mapInArrow(render, f"conv_id {kind}, n_turns bigint, turns array<struct<role:string,text:string>>, rendered string")
