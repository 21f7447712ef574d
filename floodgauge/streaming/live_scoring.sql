-- The fixed detector on one line's values and its flow's totals, as part of a select list.
if(duration > 0, bytes / duration, 0) AS byte_rate,
if(total_duration > 0, total_packets / total_duration, 0) AS flow_rate,
if(total_duration > 0, total_bytes / total_duration, 0) AS flow_byte_rate,
{fixed_scoring}
