"""Apache Spark pipelines for a digital radio network's call logs, user registry and contact lists."""
