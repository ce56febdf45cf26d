"""Record types of the monitored streams and of the message-bus envelope, as Spark DDL."""

SENSOR_READING = "id string, reading float, timestamp bigint"
SENSOR_READINGS_TABLE = "seq bigint, id string, reading float, timestamp bigint"
DESCRIPTION = "struct<id:int,msg:string>"
NESTED_EVENTS_TABLE = f"seq bigint, id int, timestamp bigint, description {DESCRIPTION}"
EXAMPLE_EVENTS_TABLE = "seq bigint, id int, timestamp bigint"
USER_RECORDS_TABLE = "id bigint, name string, email string"

SENSOR_REGISTRY_TABLE = "entry_id bigint, sensor_id string, interval_ms bigint, location string, unit string"

# Rows as a message-bus reader hands them over (the Kafka source schema).
ENVELOPE = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

TABLE_SCHEMAS = {
    "sensor_readings": SENSOR_READINGS_TABLE,
    "nested_events": NESTED_EVENTS_TABLE,
    "example_events": EXAMPLE_EVENTS_TABLE,
    "user_records": USER_RECORDS_TABLE,
    "sensor_registry": SENSOR_REGISTRY_TABLE,
    "bus_messages": ENVELOPE,
}

# Topic names of the plant message bus.
SENSOR_AVRO_TOPIC = "plant.sensor.avro"
SENSOR_JSON_TOPIC = "plant.sensor.json"
TICKS_TEXT_TOPIC = "plant.ticks.text"
USER_AVRO_TOPIC = "plant.user.avro"
