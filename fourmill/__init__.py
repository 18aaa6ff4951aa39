"""Keyword, link-graph, nearest-neighbour and matrix analytics on Apache Spark.

Exports the four core computations, their readers and the job runner.
"""

from fourmill.jobs.runner import read_result, run_job, run_jobs
from fourmill.operators.graph.reverse import reverse_graph
from fourmill.operators.matrix.norms import frobenius_norm
from fourmill.operators.text.keywords import top_keywords
from fourmill.operators.vectors.classify import knn_classify
from fourmill.sources.formats import (
    read_edge_list,
    read_matrix,
    read_samples,
    read_tagged_text,
)

__version__ = "0.1.0"

__all__ = [
    "frobenius_norm",
    "knn_classify",
    "read_edge_list",
    "read_matrix",
    "read_result",
    "read_samples",
    "read_tagged_text",
    "reverse_graph",
    "run_job",
    "run_jobs",
    "top_keywords",
]
