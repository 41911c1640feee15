"""Personal data in texts: candidate spans, voted on by weak labelers, judged by a learned classifier."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.arrays import bind, regex_spans, replace_spans
from cuadra.session import checkpoint, scratch_dir


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    """True if none of the dotted numbers is above 255."""
    return ~F.exists(F.split(value, r"\."), lambda part: bind(
        F.ltrim(part, F.lit("0")), lambda n: (F.char_length(n) > 3) | (F.lpad(n, 3, "0") > "255")))


def _is_card(value: Column) -> Column:
    return bind(_digits(value), lambda d: F.char_length(d).between(13, 19) & F.call_function("luhn_check", d))


def _is_account(value: Column) -> Column:
    """True if the check digits of an international account number are right."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    # Letters count as two digits: A is 10, Z is 35.
    digits = F.transform(F.split(turned, "(?!^)(?!$)"), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(digits, F.lit(0), lambda rest, d: (rest * F.when(d > 9, 100).otherwise(10) + d) % 97)
    return F.char_length(compact).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    Matches of ``pattern`` that pass ``valid`` are candidates. Those of
    ``certain`` kinds are always reported; others only if the classifier
    agrees. ``strict``, ``listed`` and ``cue`` are patterns of the labelers:
    for the value's usual form, for known values (a gazetteer), and for words
    that tend to stand before it.
    """

    name: str
    pattern: str
    strict: str
    listed: str
    cue: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    certain: bool = False


# Repeated groups are possessive (++), which gives the same matches and needs
# no stack; runs are entered at their beginning only, so long runs stay cheap.
_RUN_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
# Common given names in English, French, German and Spanish.
_FIRST_NAMES = """
Aaron Adam Adrian Agnes Alan Albert Alejandro Alexander Alfred Alice Amanda Amelia Ana Andrea Andreas Andrew Angela
Anna Anne Anthony Antoine Antonio Arthur Barbara Beatriz Benjamin Bernard Bernd Brigitte Camille Carla Carlos Carmen
Caroline Catherine Charles Charlotte Christian Christine Christopher Claire Clara Claudia Cristina Daniel David
Deborah Dennis Diana Diego Dieter Dominique Dorothy Eduardo Edward Elena Elisabeth Elizabeth Emily Emma Enrique Eric
Erika Eva Felix Fernando Florian Frank François Françoise Gabriel George Gerhard Grace Günter Hannah Hans Heike
Heinrich Helen Helmut Henry Hugo Ian Ignacio Ines Ingrid Isabel Isabelle Jack Jacques James Jane Javier Jean Jennifer
Jessica Joan John Jonas Jorge Joseph José Juan Julia Julien Jürgen Karen Karin Karl Katharina Kevin Klaus Laura Lena
Leon Linda Lisa Louis Louise Lucas Lucía Luis Léa Manuel Marco Margaret Maria Marie Mario Mark Marta Martin Mary María
Matthew Max Michael Michel Miguel Monica Monika Nathalie Nicholas Nicolas Nicole Oliver Olivia Pablo Patricia Patrick
Paul Paula Pedro Peter Philippe Pierre Pilar Rachel Rafael Ralf Rebecca Renate Richard Robert Rosa Samuel Sandra Sarah
Sebastian Sofia Sophie Stefan Stephen Susan Sylvie Teresa Thomas Ursula Victor Walter William Wolfgang
""".split()
KINDS = [
    Kind("email", _RUN_START + r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
         r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@[^@]+\.[A-Za-z]{2,}$", r"(?i)\.(com|org|net|edu|gov|de|es|fr|eu|uk|io)$",
         r"(?i)(e-?mail|contact|correo|courriel|write to|mailto)\W*$", certain=True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", r"^[1-9][0-9]{0,2}(\.[0-9]{1,3}){3}$",
         r"^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.", r"(?i)(\bip|host|server|address|from)\W*$",
         _is_address, certain=True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}$", r"^(4|5[1-5]|3[47]|6011)",
         r"(?i)(card|visa|mastercard|tarjeta|carte|karte|paid)\W*$", _is_card, certain=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"^\+[0-9]{1,3}[ (-].*$", r"^\+(1|3[0-9]|4[0-9])",
         r"(?i)(phone|tel|call|fax|mobile|tel[eé]fono|telefon)\W*$",
         lambda value: F.char_length(_digits(value)).between(9, 15), certain=True),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"^(?!000|666|9)...-(?!00)..-(?!0000)",
         r"^(?!)", r"(?i)(ssn|social security|insurance)[^.]{0,20}$"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3}|[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         r"^[A-Z]{2}[0-9 ]+$", r"^(AT|BE|CH|DE|ES|FR|GB|IT|NL|PT)", r"(?i)(iban|account|cuenta|konto|compte)\W*$", _is_account),
    Kind("person", r"(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?",
         r"\x20\p{Lu}\p{Ll}+\x20\p{Lu}\p{Ll}+$", rf"\x20({'|'.join(_FIRST_NAMES)})(?!\p{{L}})",
         r"(?i)(by|from|with|contact|dear|de|von|par)\W*$"),
]
_COUNTER_CUE = r"(?i)(version|isbn|issn|order|invoice|item|page|section|figure|build|ref)\W*$"
LABELERS = ["strict", "listed", "cue", "counter_cue", "set_apart"]
LEAST_SCORE = 0.9


def candidates(text: Column) -> Column:
    """All candidate spans of a text, sorted by kind as in KINDS, then start; empty for null.

    Structs of ``place`` (of the kind), ``start``, ``stop`` (code points, end
    exclusive), ``kind`` and ``votes``: 1, 0 or -1 from each of LABELERS.
    """
    return F.concat(*[F.transform(
        F.filter(regex_spans(text, kind.pattern), lambda s: kind.valid(s["value"])),
        _voted(place, kind)) for place, kind in enumerate(KINDS)])


def _voted(place: int, kind: Kind) -> Callable[[Column], Column]:
    def vote(yes: Column, otherwise: int) -> Column:
        return F.when(yes, 1).otherwise(otherwise)

    return lambda s: F.struct(
        F.lit(place).alias("place"), s["start"].alias("start"), s["stop"].alias("stop"),
        F.lit(kind.name).alias("kind"), F.array(
            vote(s["value"].rlike(kind.strict), -1), vote(s["value"].rlike(kind.listed), 0),
            vote(s["before"].rlike(kind.cue), 0), -vote(s["before"].rlike(_COUNTER_CUE), 0),
            vote(~(s["before"].rlike(r"[\p{L}\p{N}]$") | s["after"].rlike(r"^[\p{L}\p{N}]")), -1)).alias("votes"))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights: one for each labeler's vote and one for each kind."""

    votes: tuple[float, ...]
    kinds: tuple[float, ...]

    def score(self, span: Column) -> Column:
        total = F.array(*map(F.lit, self.kinds))[span["place"]]
        total = reduce(lambda a, b: a + b, (w * span["votes"][i] for i, w in enumerate(self.votes)), total)
        return 1 / (1 + F.exp(-total))

    def accepts(self, span: Column) -> Column:
        certain = [k.name for k in KINDS if k.certain]
        return span["kind"].isin(certain) | (self.score(span) >= LEAST_SCORE)


def learn_classifier(spans: DataFrame) -> SpanClassifier:
    """Train a classifier without labelled spans, from ``spans(spans)`` as ``candidates`` gives them.

    Expectation-maximisation over all candidates estimates how reliable each
    labeler is and how likely each candidate is personal data; a logistic
    regression then learns these likelihoods. Both need only the number of
    candidates for each kind and combination of votes, of which there are at
    most 3^5 a kind however large the corpus is.
    """
    counted = (spans.select(F.explode("spans").alias("s")).groupBy("s.place", "s.votes")
               .agg(F.count("*").alias("n")).collect())
    if not counted:
        return SpanClassifier((0.0,) * len(LABELERS), (0.0,) * len(KINDS))
    n = np.array([r.n for r in counted], dtype=float)
    votes = np.array([r.votes for r in counted])
    kinds = np.eye(len(KINDS))[[r.place for r in counted]]
    return _fit(votes, kinds, n, _true_odds(votes, kinds, n))


def _true_odds(votes: np.ndarray, kinds: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Likelihood of each combination of votes to be personal data, starting from the votes' majority."""
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    likely = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        log = []
        for weight in (n * likely, n * (1 - likely)):
            habits = np.einsum("i,ijv->jv", weight, cast) + 1.0
            prior = kinds @ ((kinds.T @ weight + 1.0) / (kinds.T @ n + 2.0))
            log.append(np.log(prior) + np.einsum("ijv,jv->i", cast, np.log(habits / habits.sum(1, keepdims=True))))
        likely = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return likely


def _fit(votes: np.ndarray, kinds: np.ndarray, n: np.ndarray, target: np.ndarray) -> SpanClassifier:
    """Logistic regression on soft targets by Newton steps with a small ridge penalty."""
    x = np.hstack([votes, kinds])
    weights = np.zeros(x.shape[1])
    share = n / n.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - target)) + 1e-3 * weights
        curve = (x * (share * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return SpanClassifier(tuple(map(float, weights[:votes.shape[1]])), tuple(map(float, weights[votes.shape[1]:])))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier | None = None,
                       text_col: str = "text") -> DataFrame:
    """Replace the text column by ``spans``: its personal data, sorted by kind, then start.

    The candidates are found once and stored; the classifier, unless given,
    is learned from all of them. Null and empty texts have no spans.
    """
    found = docs.withColumn("spans", candidates(F.col(text_col))).drop(*{text_col} - {"spans"})
    if classifier is None:
        found = checkpoint(found)
        classifier = learn_classifier(found)
    return found.withColumn("spans", F.filter("spans", classifier.accepts))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put ``[EMAIL]``, ``[CARD]`` and so on in the place of personal data; all columns stay.

    Overlapping spans are replaced as one. Null texts stay null. The rows are
    stored once with their candidates, from all of which a classifier is
    learned before it decides on each.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "personal-data-candidates")
    docs.select(F.struct("*").alias("row"), candidates(F.col(text_col)).alias("spans")).write.parquet(path)
    stored = spark.read.parquet(path)
    classifier = learn_classifier(stored)
    found = F.array_sort(F.transform(F.filter("spans", classifier.accepts), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    redacted = bind(found, lambda spans: replace_spans(
        F.col("row")[text_col], spans, lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
    return stored.select(F.col("row").withField(text_col, redacted).alias("row")).select("row.*")
