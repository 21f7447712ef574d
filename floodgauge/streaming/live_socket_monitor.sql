-- uses: live_flow_scores
SELECT source_address, source_port, destination_address, destination_port, protocol, score, flagged
FROM live_flow_scores
