-- uses: live_score_history
SELECT source_address, source_port, destination_address, destination_port, protocol,
    min(second_start) FILTER (flagged) AS alert_second,
    arg_min(score, second_start) FILTER (flagged) AS score,
    date_diff('second', min(second_start), alert_second) AS seconds_to_alert
FROM live_score_history
GROUP BY source_address, source_port, destination_address, destination_port, protocol
HAVING bool_or(flagged)
