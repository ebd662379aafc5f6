"""Toxicity scores from a weighted finite-state grammar of clauses.

Five small transducers read the words of a clause in step: one looks for insults, one for
threats, one for whom the clause is aimed at, one for negation and one for reported speech.
Their product is one automaton; the state in which it ends names the kind of clause ("an
insult, aimed at someone, in reported speech"). Each kind weighs as much as labelled
documents show. A single insult that is aimed at nobody never makes a text toxic by itself,
nor do any number of negated or reported clauses.

The insult lexicon starts from a few English words and learns further words and word
beginnings from the labelled documents: those that occur in many different surroundings in
toxic documents and hardly in others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import extended_schema

#: Symbols that words are read as.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Words that aim a clause at someone, deny it or report it, and verbs of violence.
TARGETS = frozenset("you your you're youre u ur he she they them him her we us everyone nobody people du dich dir ihr sie er tu toi te vous il elle ils tú ti usted ustedes él ella ellos".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't didn't doesn't without nicht kein keine nie pas jamais aucun nunca jamás tampoco".split())
REPORTS = frozenset("said says called calls calling wrote writes told quote quoted reported allegedly claimed sagte nannte schrieb zitierte disait appelait écrivait dijo llamó escribió".split())
THREATS = frozenset("kill killing murder hurt destroy beat stab shoot burn hang strangle töten umbringen verletzen schlagen tuer frapper brûler détruire matar golpear quemar destruir".split())
INSULTS = frozenset("idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown".split())

#: Log-odds that a text cannot exceed by one mild clause: a probability of a quarter.
MILD = math.log(0.25 / 0.75)
#: Odds at which a lexicon entry may be a coincidence.
CHANCE = 1e-7

_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:['’]\p{L}+)?|[.!?;:\n]+")

#: Each transducer: (state, symbol) -> state; a pair that is not listed keeps the state.
_INSULT = {(0, INSULT): 1, (1, INSULT): 2}  # once, repeatedly
_THREAT = {(0, THREAT): 1, (1, TARGET): 2}  # a threat needs somebody after its verb
_TARGET = {(0, TARGET): 1}
_NEGATION = {(0, NEGATION): 1, (1, OTHER): 2, (2, OTHER): 0, (1, INSULT): 3, (2, INSULT): 3, (1, THREAT): 3, (2, THREAT): 3}  # reaches over one word
_REPORT = {(0, REPORT): 1, (1, INSULT): 2, (1, THREAT): 2}  # reports what follows it
_PARTS = ((_INSULT, 3), (_THREAT, 3), (_TARGET, 2), (_NEGATION, 4), (_REPORT, 3))


@cache
def composed() -> tuple[dict[tuple[int, int], int], list[str]]:
    """The product of the transducers: transitions, and the clause kind of each state ('' if harmless)."""
    states = list(product(*(range(size) for _, size in _PARTS)))
    index = {state: i for i, state in enumerate(states)}
    steps = {
        (index[state], symbol): index[tuple(part.get((s, symbol), s) for s, (part, _) in zip(state, _PARTS, strict=True))]
        for state in states
        for symbol in range(6)
    }

    def kind(state: tuple[int, ...]) -> str:
        insult, threat, target, negation, report = state
        if not insult and threat < 2:
            return ""
        marks = [("threat", threat == 2), ("insult", insult), ("repeated", insult == 2), ("aimed", target), ("negated", negation == 3), ("reported", report == 2)]
        return "+".join(name for name, on in marks if on)

    return steps, [kind(state) for state in states]


@dataclass
class Lexicon:
    """Insults as whole words and as word beginnings."""

    words: frozenset[str]
    beginnings: frozenset[str] = frozenset()
    lengths: tuple[int, ...] = ()
    known: dict[str, int] = field(default_factory=dict)

    def symbol(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.known[word] = self._symbol(word)
        return found

    def _symbol(self, word: str) -> int:
        if word in self.words or any(word[:n] in self.beginnings for n in self.lengths):
            return INSULT
        for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            if word in words:
                return symbol
        return OTHER


def clause_kinds(text: str, lexicon: Lexicon) -> list[str]:
    """The kinds of all harmful clauses of a text, in order."""
    steps, kinds = composed()
    words = _WORD.findall(text.lower())
    symbols = list(map(lexicon.symbol, words))
    if INSULT not in symbols and THREAT not in symbols:
        return []
    found, state = [], 0
    for word, symbol in zip(words, symbols, strict=True):
        if symbol == OTHER and word[0] in ".!?;:\n":
            if kinds[state]:
                found.append(kinds[state])
            state = 0
        else:
            state = steps[state, symbol]
    return [*found, kinds[state]] if kinds[state] else found


def is_excused(kind: str) -> bool:
    """Whether a clause denies or reports its insult or threat."""
    return "negated" in kind or "reported" in kind


def is_mild(kind: str) -> bool:
    """Whether a clause is excused, or has a single insult that is aimed at nobody."""
    return is_excused(kind) or kind == "insult"


@dataclass
class ToxicityModel:
    """An insult lexicon, the weight of each clause kind, and the log-odds of a text without any."""

    lexicon: Lexicon
    weights: dict[str, float]
    base: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic: its heaviest clause decides, further ones add less and less.

        Of the excused clauses only the heaviest counts, and only if it outweighs all others.
        """
        found = [(is_excused(kind), self.weight(kind)) for kind in clause_kinds(text or "", self.lexicon)]
        meant = sorted((w for excused, w in found if not excused), reverse=True)
        logit = self.base + max(sum(w * 0.5**i for i, w in enumerate(meant)), max((w for excused, w in found if excused), default=0.0))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


    def weight(self, kind: str) -> float:
        """What a clause adds to the log-odds; a kind without labelled examples is toxic unless it is mild."""
        known = self.weights.get(kind, 0.0 if is_excused(kind) else -self.base)
        return min(known, MILD - self.base) if is_mild(kind) else known


def _picked(labels: DataFrame, toxic: str, keys: list[str], limit: int) -> DataFrame:
    """Keys of up to `limit` toxic and four times as many other labelled rows, by a hash of their key."""
    rows = labels.where(F.col(toxic).isNotNull()).select(*keys, F.col(toxic).cast("int").alias("label"))
    order = F.xxhash64(*keys, F.lit("sample"))
    return rows.where("label = 1").orderBy(order).limit(limit).unionByName(rows.where("label = 0").orderBy(order).limit(4 * limit))


def learn_lexicon(sample: DataFrame, toxic_share: float, most_words: int = 10_000) -> Lexicon:
    """Words and word beginnings that mark toxic texts, from (text, label) rows.

    Each different surrounding (previous and next word) counts once, so a text copied many
    times adds nothing. An entry has so many of them in toxic texts that chance would hardly
    put them all there, and at most a twentieth as many in others. A beginning (4 to 6
    letters) must also continue in at least three ways. The `most_words` most frequent entries are kept.
    """
    least = max(4, math.ceil(math.log(CHANCE) / math.log(min(max(toxic_share, 0.01), 0.5))))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = ["", *(w for w in _WORD.findall(text.lower()) if w[0] not in ".!?;:\n"), ""]
                seen.update((w, label, f"{a} {b}") for a, w, b in zip(words, words[1:], words[2:], strict=False) if len(w) > 3 and w.isalpha())
            columns = list(zip(*seen, strict=True)) or [[], [], []]
            yield pa.record_batch([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.string())], names=["word", "label", "around"])

    words = (
        sample.mapInArrow(surroundings, "word string, label int, around string")
        .distinct()
        .groupBy("word")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other"))
    )
    lengths = F.sequence(F.lit(4), F.least(F.lit(6), F.char_length("word") - 1))
    beginnings = (
        words.where(F.char_length("word") > 4)
        .select(F.explode(F.transform(lengths, lambda n: F.left(F.col("word"), n))).alias("word"), "toxic", "other")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count(F.lit(1)).alias("endings"))
        .where("endings >= 3")
        .select("word", "toxic", "other", F.lit(True).alias("beginning"))
    )
    chosen = words.withColumn("beginning", F.lit(False)).unionByName(beginnings).where((F.col("toxic") >= least) & (F.col("toxic") >= 20 * F.col("other")))
    top = chosen.orderBy(F.desc("toxic"), "word", "beginning").limit(most_words).collect()
    found = frozenset(row["word"] for row in top if row["beginning"])
    return Lexicon(INSULTS | {row["word"] for row in top if not row["beginning"]}, found, tuple(sorted({len(b) for b in found})))


def learn_toxicity(docs: DataFrame, labels: DataFrame, keys: list[str], text: str = "text", toxic: str = "toxic", limit: int = 2_500) -> ToxicityModel:
    """Learns lexicon and clause weights from `limit` toxic texts and four times as many others at most.

    Without any labelled toxic text the built-in words and even weights are used.
    """
    picked = _picked(labels, toxic, keys, limit)
    labelled = {row["label"]: row["count"] for row in picked.groupBy("label").count().collect()}
    sample = docs.select(*keys, F.col(text).alias("text")).join(F.broadcast(picked), keys).select("text", "label").where("text IS NOT NULL")
    lexicon = learn_lexicon(sample, labelled.get(1, 0) / max(1, sum(labelled.values())))

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(kind, label) for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True) for kind in sorted(set(clause_kinds(text, lexicon))) or [""]]
            yield pa.record_batch({"kind": pa.array([r[0] for r in rows], pa.string()), "label": pa.array([r[1] for r in rows], pa.int32())})

    counted = {(row["kind"], row["label"]): row["count"] for row in sample.mapInArrow(kinds, "kind string, label int").groupBy("kind", "label").count().collect()}
    toxic_kinds = {kind for kind, _ in counted}
    base = max(-6.0, min(-2.0, math.log((counted.get(("", 1), 0) + 0.5) / (counted.get(("", 0), 0) + 0.5))))
    odds = {kind: math.log((counted.get((kind, 1), 0) + 0.5) / (counted.get((kind, 0), 0) + 0.5)) for kind in toxic_kinds if kind}
    weights = {kind: known - base if known > 0 else 0.0 for kind, known in odds.items()}  # kinds of mostly harmless texts never add up
    return ToxicityModel(lexicon, weights, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keys: list[str], text: str = "text") -> DataFrame:
    """The `keys` columns of every row and `score` (0 to 1); NULL and empty texts get the base score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column("scored_text")]
            names = [n for n in batch.schema.names if n != "scored_text"]
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(scores, pa.float64())], names=[*names, "score"])

    rows = docs.select(*[F.col(k) for k in keys], F.col(text).alias("scored_text"))
    return rows.mapInArrow(score, extended_schema(rows, ["scored_text"], "score double"))
