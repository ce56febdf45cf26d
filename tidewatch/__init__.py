"""tidewatch: sensor and message-bus analytics as composable Spark DataFrame jobs.

The package is organised by what each part does:

* ``sources``   - readers for the sensor, event and message-bus tables and their stream forms;
* ``functions`` - column expressions: bare Avro codecs, text renderings, integer text checks;
* ``operators`` - ``DataFrame -> DataFrame`` transforms: per-key monitors, event-time audits,
  windows, message decoding, routing and audits, frequency sketches;
* ``sinks``     - writers: output tables with quarantines, message publishing, console echo;
* ``streaming`` - Structured Streaming jobs and the stateful processors behind them;
* ``plans``     - complete jobs of ``(spark, tables_dir)`` that read the tables, run the
  operators and write their outputs.
"""

__all__ = ["session"]
