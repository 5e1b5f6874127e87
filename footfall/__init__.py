"""Item-to-item recommendations from interaction logs, on Apache Spark.

The pipeline builds an item transition graph from a log, generates a corpus of random walks over the graph,
trains skip-gram item embeddings on the corpus, and recommends each item's nearest neighbors.
"""
