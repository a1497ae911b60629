"""Public-opinion analytics on microblog posts, comments and user profiles, built on Spark.

The package turns raw crawler dumps into typed tables, ranks posts by engagement, profiles
each topic's audience, counts words per topic in batch and live, labels sentiment and news
category, and finds themes with TF-IDF, topic models, word vectors and clustering.

Layout:

- ``sources``    readers for raw record tables, word lists, the labelled corpus, the order
                 report, and versioned table storage (the sinks)
- ``functions``  column expressions: record splitting, region and gender codes, day parsing,
                 verdict rules, dictionary segmentation and token filters
- ``operators``  DataFrame-to-DataFrame operators: parsing, keyed stores, ranking, reports,
                 audience, words and features, classification, topics, corrections, quality
- ``plans``      end-to-end jobs that read raw tables and write result tables
- ``streaming``  Structured Streaming jobs: live word cloud, topic index, log cleaning
"""

__all__ = ["session"]
