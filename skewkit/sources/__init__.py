"""Sources and sinks: text shards, pair and vector shards, typed warehouse loads."""
