"""Language identification using hyperdimensional text profiles.

A language's prototype is the sum of the profiles of all its labelled texts. Each task computes
partial sums, so training shuffles one vector per task and language. Prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from barlens.llm.corpus import text_or_empty, select_texts
from barlens.llm.kernels.hypervectors import HypervectorEncoder

DEFAULT_ENCODER = HypervectorEncoder()
# Prototypes are sent to every task. A higher cardinality suggests the labels are not languages.
MAX_LANGUAGES = 2000


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one prototype vector per language."""

    prototypes: Mapping[str, Sequence[int]]
    space: HypervectorEncoder = DEFAULT_ENCODER

    @classmethod
    def fit(
        cls, docs: DataFrame, encoder: HypervectorEncoder = DEFAULT_ENCODER
    ) -> LanguageModel:
        """Train on the full ``text`` of rows with a non-null ``lang``; no other column is read.

        Texts without letters contribute nothing, and duplicate rows count once per occurrence.
        """
        labelled = docs.select(docs["lang"].cast("string"), text_or_empty(docs)).toDF(
            "lang", "text"
        )
        ordered_values = sort_array(collect_list(struct("dimension", "value")))["value"]
        prototypes = (
            labelled.filter("lang IS NOT NULL")
            .mapInArrow(encoder.language_sums, "lang string, profile array<long>")
            .select("lang", posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(ordered_values)
            .take(MAX_LANGUAGES + 1)
        )
        if len(prototypes) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        return cls(
            {lang: vector for lang, vector in prototypes if any(vector)}, encoder
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a cosine similarity ``score`` (0 to 1) per row.

        Predictions depend only on the text, so duplicate rows get the same result and ``doc_id``
        may be null. Ties are broken alphabetically. Null texts and texts without letters get
        ``und`` with a score of 0, as does every text if the model has no prototypes.
        """
        predict_batches = partial(self.space.predictions, dict(self.prototypes))
        return select_texts(docs).mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )
