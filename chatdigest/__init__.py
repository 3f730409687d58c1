"""chatdigest: chat summarization and usage analytics on Apache Spark.

The package turns chat history into summary requests, summarizes them in batch
or with Structured Streaming, routes the replies back to their channels and
reports how the service is used.  Every job is a DataFrame plan; Python runs on
executors only inside a caller-supplied language-model backend.

Layout:
    functions   column expressions (commands, transcripts, JSON, text)
    sources     table readers, topic transports and sinks
    operators   DataFrame -> DataFrame building blocks
    plans       named jobs over a folder of tables, one per report or export
    streaming   Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
