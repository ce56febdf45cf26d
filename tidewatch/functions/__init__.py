"""Column expressions used by the operators: bare Avro codecs and text renderings."""
