"""2D PCA projection of embeddings for visualising class separation."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.scores import is_finite_vector
from newsloom.models.head import EMBEDDING_SIZE


def project_embeddings(
    frame: DataFrame, embedding_size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Replace each complete `embedding` with its `x` and `y` coordinates on the first two principal components.

    Unlike neighbour embedding methods, PCA needs no pairwise row comparisons, so it scales to a whole corpus.
    """
    embedding = F.col("embedding")
    vectors = frame.filter(is_finite_vector(embedding, embedding_size)).withColumn(
        "embedding", array_to_vector(embedding)
    )
    projected = (
        PCA(k=2, inputCol="embedding", outputCol="point")
        .fit(vectors)
        .transform(vectors)
    )
    point = vector_to_array(F.col("point"))
    return projected.withColumns({"x": point[0], "y": point[1]}).drop(
        "embedding", "point"
    )
