"""MLlib random forests and gradient-boosted trees, trained as a single direction model across all symbols."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tapewise.functions.numbers import all_finite
from tapewise.functions.sql import quoted
from tapewise.models.ensembles import Boosting, RandomForest
from tapewise.models.pooled_forest import forest_probability, fit_forest
from tapewise.models.trees import Trees
from tapewise.operators.cleaning import require_columns
from tapewise.session import shared_folder


def build_mllib_classifier(
    settings: RandomForest | Boosting,
) -> RandomForestClassifier | GBTClassifier:
    """Build the MLlib estimator for ``settings``. MLlib's boosting is first-order and has no leaf settings."""
    common_params = {
        "maxDepth": settings.depth,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
    }
    if isinstance(settings, RandomForest):
        return RandomForestClassifier(
            numTrees=settings.trees, featureSubsetStrategy="sqrt", **common_params
        )
    return GBTClassifier(
        maxIter=settings.iterations,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        **common_params,
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib model and its feature names. Save it with ``fitted.save``.

    For large forests, ``ensemble`` also holds the trees as arrays for vectorised batch scoring.
    """

    features: list[str]
    fitted: PipelineModel
    ensemble: Trees | None = None

    @property
    def importances(self) -> list[float]:
        """Feature importances, as fractions of the total impurity reduction."""
        return self.fitted.stages[-1].featureImportances.toArray().tolist()

    def positive_probability(self, df: DataFrame) -> DataFrame:
        """Return the rows whose features are all finite, with the ``probability`` of label 1 added."""
        valid_df = df.filter(all_finite(self.features))
        if self.ensemble is not None:
            return valid_df.withColumn(
                "probability", forest_probability(self.ensemble, self.features)
            )
        scored_df = self.fitted.transform(valid_df)
        return scored_df.select(
            *map(quoted, df.columns),
            vector_to_array("probability")[1].alias("probability"),
        )


@dataclass(frozen=True)
class PooledTrees:
    """Distributed trainer for a binary ``RandomForest`` or ``Boosting`` model. The data need not fit in one task.

    MLlib stores a forest's bootstrap sample counts at four bytes per row per tree. Above ``max_stored_draws`` counts,
    ``fit_forest`` is used instead, on all rows and with the same settings. Its samples differ as with another seed.
    """

    settings: RandomForest | Boosting
    max_stored_draws: int = 2**26

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> TreeModel:
        """Fit on the complete rows of ``train_df``. Long-running fits checkpoint to the shared folder."""
        shared_folder(train_df.sparkSession)
        train_df = require_columns(train_df, ["label", *features]).filter(
            f"label IS NOT NULL AND {all_finite(features)}"
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        if (
            isinstance(self.settings, RandomForest)
            and self.settings.depth > 0
            and self.settings.trees > 1
        ):
            row_count, is_binary = train_df.selectExpr(
                "count(1)", "every(label IN (0, 1))"
            ).first()
            if is_binary and row_count * self.settings.trees > self.max_stored_draws:
                forest, ensemble = fit_forest(
                    train_df, features, self.settings, row_count
                )
                return TreeModel(
                    list(features), PipelineModel([assembler, forest]), ensemble
                )
        return TreeModel(
            list(features),
            Pipeline(stages=[assembler, build_mllib_classifier(self.settings)]).fit(
                train_df
            ),
        )
