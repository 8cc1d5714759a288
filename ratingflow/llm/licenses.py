"""License statements in documents, by ordered signature rules.

Every rule is a regular expression over a text's words.  A rule runs only on
texts that hold one of its keywords, and a detection inside a longer one of the same or
a higher rank gives way to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.license_rules import FORMS, NAMES, PHRASES, SHORT_NAMES, TEXTS

#: What stands between words: ASCII that is neither digit nor letter.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: What the shorthands in patterns stand for.
SHORTHANDS = {"<l>": "licen[sc]e", "<v>": "(?:(?: v(?:ersion)?)? | ?v?)", "<w>": " (?:v ?|version )?"}
#: After a short name in a form: the name goes on, and the rule for the longer one decides.
GOES_ON = "(?! (?:licen[sc]e|software|style|zero|no|v|version|v?[0-9][^ ]*)(?![^ ]))"

#: Rank and sureness of each kind of rule.  Nothing suppresses the phrases.
PHRASE_RANK, PHRASE_SURE = 4, 0.9
TEXT_RANK, TEXT_SURE = 3, 0.95
NAME_RANK, NAME_SURE = 2, 0.9
FORM_RANK, FORM_SURE = 1, 0.8


def written_out(pattern: str) -> str:
    """A pattern with its shorthands replaced."""
    for short, long in SHORTHANDS.items():
        pattern = pattern.replace(short, long)
    return pattern


def signature_rules() -> list[tuple[str, str, str, float, int]]:
    """All rules in order: label, keywords, pattern, how sure it is, rank."""
    rules = [(*rule, PHRASE_SURE, PHRASE_RANK) for rule in PHRASES]
    rules += [(*rule, TEXT_SURE, TEXT_RANK) for rule in TEXTS]
    rules += [(*rule, NAME_SURE, NAME_RANK) for rule in NAMES]
    rules += [(label, keywords, form.format(name + GOES_ON * form.endswith("{}")), FORM_SURE, FORM_RANK)
              for form in FORMS for label, keywords, name in SHORT_NAMES]
    return [(label, keywords, rf"(?<![^ ]){written_out(pattern)}(?![^ ])", sure, rank)
            for label, keywords, pattern, sure, rank in rules]


def _rules_column() -> Column:
    return F.array(*(F.struct(F.lit(label).alias("label"), F.split(F.lit(keywords), " ").alias("keywords"),
                              F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"), F.lit(rank).alias("rank"))
                     for label, keywords, pattern, sure, rank in signature_rules()))


def _n_words(text: Column) -> Column:
    """Words of a text of words that one blank parts, with blanks at its ends or not."""
    return F.size(F.filter(F.split(text, " "), lambda w: w != ""))


def _places(words: Column, rule: Column) -> Column:
    """Every place where a rule matches: first word, word after the last, and the rule's values."""
    matches = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    gaps = F.split(words, rule["pattern"])
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def place(state: Column, k: Column) -> Column:
        first = state["at"] + _n_words(F.element_at(gaps, k))
        end = first + _n_words(F.element_at(matches, k))
        found = F.struct(first.alias("first"), end.alias("end"), rule["rank"].alias("rank"),
                         rule["label"].alias("label"), rule["sure"].alias("sure"))
        return F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found"))

    return F.when(F.size(matches) > 0, F.aggregate(F.sequence(F.lit(1), F.size(matches)), zero, place)["found"])


_SPANS = "array<struct<first:int,end:int,rank:int,label:string,sure:double>>"


def _unsuppressed(spans: Column) -> Column:
    """Spans that lie in no other of the same or a higher rank.

    Spans go by their first word, longer ones first, so whatever holds a span
    comes before it; the furthest end so far at each rank decides.
    """
    in_order = F.array_sort(spans, lambda a, b: F.coalesce(*(
        F.when(x < y, -1).when(x > y, 1) for x, y in (
            (a["first"], b["first"]), (b["end"], a["end"]), (b["rank"], a["rank"]), (a["label"], b["label"]))),
        F.lit(0)))
    ranks = range(1, PHRASE_RANK + 1)
    zero = F.struct(*(F.lit(0).alias(f"end_{r}") for r in ranks), F.array().cast(_SPANS).alias("kept"))

    def step(state: Column, span: Column) -> Column:
        held = F.lit(False)
        for r in ranks:
            held = held | ((span["rank"] <= r) & (span["end"] <= state[f"end_{r}"]))
        return F.struct(
            *(F.greatest(state[f"end_{r}"], F.when(span["rank"] == r, span["end"]).otherwise(0)).alias(f"end_{r}")
              for r in ranks),
            F.when(held & (span["rank"] < PHRASE_RANK), state["kept"])
            .otherwise(F.array_append(state["kept"], span)).alias("kept"))

    return F.aggregate(in_order, zero, step)["kept"]


def license_statements(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, in place of columns of those names.

    ``licenses`` lists the detections in a text by their place: first word and
    word after the last (from 0), rank, label and how sure the rule is.  It is
    empty where there are none; null and empty texts have no words.  Words are
    runs of digits, letters and other non-ASCII characters, A-Z taken as a-z.

    Each row is worked out by itself: nothing is joined or shuffled.  One pass
    over the text looks for any keyword at all, and only texts with one are
    split into words.
    """
    keywords = sorted({word for _, words, *_ in signature_rules() for word in words.split()})
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    edge = SEPARATOR[1:-1]
    gate = text.rlike(rf"(?i)(?<![^{edge}])(?:{'|'.join(keywords)})(?![^{edge}])")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.trim(F.translate(F.regexp_replace(text, SEPARATOR + "+", " "), upper, lower))
    names = [c for c in docs.columns if c not in ("n_words", "licenses")]
    # The generators keep the optimizer from repeating these texts in each later expression.
    gated = docs.select(*(F.col(f"`{c}`") for c in names), F.regexp_count(text, F.lit(_WORD)).alias("n_words"),
                        F.explode(F.array(F.when(gate, words))).alias("__words"))
    present = F.array_intersect(F.split("__words", " "), F.array(*map(F.lit, keywords)))
    gated = gated.select("*", F.explode(F.array(present)).alias("__keywords"))
    active = F.filter(_rules_column(), lambda r: F.arrays_overlap("__keywords", r["keywords"]))
    spans = F.flatten(F.filter(F.transform(active, lambda r: _places(F.col("__words"), r)),
                               lambda found: found.isNotNull()))
    licenses = F.when(F.col("__words").isNotNull(), _unsuppressed(spans)).otherwise(F.array().cast(_SPANS))
    return gated.select(*(F.col(f"`{c}`") for c in names), F.col("n_words").cast("long"),
                        F.explode(F.array(licenses)).alias("licenses"))
