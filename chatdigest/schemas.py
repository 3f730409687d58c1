"""Declared schemas.  Inputs are always read with these, never inferred."""

from pyspark.sql import types as T

MESSAGE = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

CHAT = T.ArrayType(MESSAGE)

# One fetch of one chat message, as exported from the chat service.
CHAT_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# A summary request: the channel, the requester and the messages to summarize.
REQUEST = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("chat", CHAT),
])

# A request built from the chat history, with the count its command asked for.
ASSEMBLED_REQUEST = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("chat", CHAT),
])

# One line of a request log file.
REQUEST_LINES = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# A record of a message topic, with the columns a Kafka source produces.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

HOST = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("ip", T.StringType()),
])

STREAM_LABELS = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("namespace", T.StringType()),
])

# One ingested request log line in the usage store.
USAGE_DOC = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("chat", CHAT),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("raw", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("host", HOST),
    T.StructField("stream", STREAM_LABELS),
])

# One call to the completion service.
MODEL_RESPONSES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Documents, completion calls and replies of requests that carry the message id of their command.
COMMAND_DOCS = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
])
COMMAND_RESPONSES = T.StructType([T.StructField("command_id", T.LongType()), *MODEL_RESPONSES.fields[1:]])
COMMAND_REPLIES = T.StructType([T.StructField("command_id", T.LongType()), *TOPIC_RECORD.fields])

CHANNEL_DIRECTORY = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("guild_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("archived_at", T.TimestampType()),
])

# A command left without a reply.
OVERDUE_COMMAND = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

DAILY_REQUESTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("requests", T.LongType()),
])

TABLES = {
    "chat_messages": CHAT_MESSAGES,
    "request_lines": REQUEST_LINES,
    "request_records": TOPIC_RECORD,
    "reply_records": TOPIC_RECORD,
    "usage_docs": USAGE_DOC,
    "model_responses": MODEL_RESPONSES,
    "channel_directory": CHANNEL_DIRECTORY,
    "command_docs": COMMAND_DOCS,
    "command_responses": COMMAND_RESPONSES,
    "command_replies": COMMAND_REPLIES,
}
