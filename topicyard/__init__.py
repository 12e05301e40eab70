"""Content-based Avro message routing on Spark, with delivery auditing and throughput metrics."""

from topicyard.operators.decode import RecordSchema
from topicyard.operators.routing import Route
from topicyard.session import build_session
from topicyard.sources.kafka import KafkaTopics, open_topics
from topicyard.sources.topics import FolderTopics, Topics
from topicyard.streaming.router import Router, RouterSettings
from topicyard.streaming.verifier import Verifier

__all__ = [
    "FolderTopics",
    "KafkaTopics",
    "RecordSchema",
    "Route",
    "Router",
    "RouterSettings",
    "Topics",
    "Verifier",
    "build_session",
    "open_topics",
]
