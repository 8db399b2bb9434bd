"""Languages of a document as a mixture, fitted by expectation-maximisation over n-gram likelihoods."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import keep_batches_short

BUCKETS = 1 << 14     #: hashed byte trigrams
SAMPLE = 10_000       #: labelled texts that are learned from in each language, about
STEPS = 25            #: expectation-maximisation steps at most
PENALTY = 8.0         #: log likelihood that another language must gain, times the log of the text's trigrams
PRIOR = 0.5           #: added to each bucket's count

#: Letters in lower case; digits, symbols and white space say nothing about a language and become one space.
LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the byte trigrams of all words, with one space between words."""
    line = b" ".join((text or "").lower().encode().translate(LETTERS).split())
    c = np.frombuffer(b" " + line + b" " if line else b"", np.uint8).astype(np.uint32)
    return ((c[:-2] << 16 | c[1:-1] << 8 | c[2:]) * np.uint32(2_654_435_761)) >> np.uint32(18)


@dataclass
class Languages:
    names: list[str]
    chances: np.ndarray   #: of each bucket in each language, (BUCKETS, languages)

    def _mix(self, chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of the given languages and the log likelihood of the text under them."""
        share = np.full(chances.shape[1], 1 / chances.shape[1])
        for _ in range(STEPS if len(share) > 1 else 0):
            new = share * (chances.T @ (counts / (chances @ share))) / counts.sum()
            done = np.abs(new - share).max() < 1e-3
            share = new
            if done:
                break
        return share, float(counts @ np.log(chances @ share))

    def proportions(self, text: str | None) -> dict[str, float]:
        """Languages of a text and their shares, the largest first; nothing for a text without letters.

        All languages are fitted together first. They then enter in the order of their share for as long as each
        raises the likelihood by more than its penalty.
        """
        if not self.names or not any(c.isalpha() for c in text or ""):
            return {}
        counts = np.bincount(trigrams(text), minlength=BUCKETS)
        buckets = np.flatnonzero(counts)
        if not len(buckets):
            return {}
        counts = counts[buckets]
        chances = self.chances[buckets]
        order = np.argsort(-self._mix(chances, counts)[0], kind="stable")
        chosen, (share, likelihood) = order[:1], self._mix(chances[:, order[:1]], counts)
        for n in range(2, len(order) + 1):
            more, better = self._mix(chances[:, order[:n]], counts)
            if better - likelihood <= PENALTY * np.log(counts.sum()):
                break
            chosen, share, likelihood = order[:n], more, better
        ranked = sorted(zip(share.tolist(), chosen.tolist()), key=lambda x: (-x[0], x[1]))
        return {self.names[i]: round(s, 4) for s, i in ranked}


def learn_languages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample: int = SAMPLE) -> Languages:
    """Trigram chances of every language named in ``lang``, from about ``sample`` texts of each, drawn by a hash of their key.

    Without any named language the model knows none and finds none.
    """
    keep_batches_short(docs.sparkSession)
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = known.groupBy(lang).count()
    drawn = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("draw")).join(
        F.broadcast(sizes.select(F.col(lang).alias("lang"), (F.lit(float(sample)) / F.col("count")).alias("part"))), "lang"
    ).where(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * F.col("part"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, t in zip(batch["lang"], batch["text"]):
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                totals[name] += np.bincount(trigrams(t), minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": used, "n": total[used]})
    counted = (drawn.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return Languages([], np.empty((BUCKETS, 0)))
    table = counted.pivot_table(index="bucket", columns="lang", values="n", fill_value=0).reindex(range(BUCKETS), fill_value=0)
    table = table[sorted(table.columns)] + PRIOR
    return Languages(list(table.columns), (table / table.sum()).to_numpy())


def languages(docs: DataFrame, model: Languages, text: str = "text") -> Column:
    """Map column from language to its share of the whole text; empty for null texts and texts without letters."""
    keep_batches_short(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def mixed(texts: pd.Series) -> pd.Series:
        known = Languages(**shared.value)
        return pd.Series([[{"lang": k, "share": v} for k, v in known.proportions(t).items()] for t in texts], dtype=object)
    return mixed(F.col(text))
