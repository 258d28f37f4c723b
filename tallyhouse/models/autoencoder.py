"""A denoising linear autoencoder that detects anomalies by reconstruction error."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.detector import Detector
from tallyhouse.models.scaling import FeatureScaling

ENCODING_DIM = 10
CONTAMINATION = 0.05

# Noise variance assumed for denoising, as a fraction of the mean feature variance.
NOISE = 0.05


@dataclass(frozen=True)
class LinearAutoencoder(Detector):
    """The optimal denoising linear autoencoder for min-max scaled features, with ``encoding_dim`` latent dimensions.

    It is solved in closed form from the covariance matrix instead of trained iteratively: keep the leading principal
    components and shrink each by ``variance / (variance + noise variance)``. Outliers along low-variance directions
    therefore have a high reconstruction error at any encoding size. All components are stored with their explained
    variance ratios (``shares``), so changing ``encoding_dim`` does not require refitting.
    """

    components: list[list[float]]
    shares: list[float]
    encoding_dim: int

    @classmethod
    def fit(
        cls, df: DataFrame, scaling: FeatureScaling, encoding_dim: int = ENCODING_DIM
    ) -> LinearAutoencoder:
        num_features = len(scaling.features)
        if scaling.lows == scaling.highs or scaling.row_count < 2:
            return cls(
                scaling,
                np.eye(num_features).tolist(),
                [0.0] * num_features,
                encoding_dim,
            )
        vectors = df.select(
            array_to_vector(F.array(*scaling.min_max())).alias("features")
        )
        pca_model = PCA(k=num_features, inputCol="features").fit(vectors)
        # Round for reproducibility: the last digits depend on task completion order.
        variance_ratios = np.nan_to_num(pca_model.explainedVariance.toArray()).round(9)
        components = pca_model.pc.toArray().T.round(6)
        # Zero-variance components have an arbitrary rotation, so derive them from the other components.
        components[variance_ratios == 0] = np.linalg.qr(
            components[variance_ratios > 0].T, mode="complete"
        ).Q.T[variance_ratios == 0]
        return cls(scaling, components.tolist(), variance_ratios.tolist(), encoding_dim)

    def anomaly_score(self) -> Column:
        """Return the mean squared reconstruction error of the scaled features."""
        num_features = len(self.scaling.features)
        residual_factors = NOISE / (NOISE + num_features * np.array(self.shares))
        residual_factors[self.encoding_dim :] = 1
        residual_matrix = np.array(self.components) * residual_factors[:, None]

        def reconstruction_error(*features: pd.Series) -> pd.Series:
            # Sum feature by feature: a matrix product may round identical rows differently in the last bit.
            residuals = sum(
                np.outer(weights, feature)
                for weights, feature in zip(residual_matrix.T, features)
            )
            return pd.Series(sum(residuals**2) / num_features)

        return F.pandas_udf(reconstruction_error, "double")(
            *self.scaling.min_max_centered()
        )
