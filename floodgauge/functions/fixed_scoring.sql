-- The fixed detector's weights, score and verdict, as part of a select list.
(destination_port = 80)::DOUBLE AS w_port,
(destination_address IN ('192.168.100.3', '192.168.100.5', '192.168.100.6', '192.168.100.7'))
    ::DOUBLE AS w_address,
1 - least(abs(packets - 5.909105626202674e0) / (3 * 3.2784993361685184e0), 1) AS w_packets,
1 - least(abs(bytes - 529.8851801659653e0) / (3 * 240.0539442965255e0), 1) AS w_bytes,
1 - least(abs(rate - 0.27486262284753876e0) / (3 * 0.18712897621757338e0), 1) AS w_rate,
1 - least(abs(byte_rate - 33.86546680087338e0) / (3 * 17.010164888097375e0), 1) AS w_byte_rate,
1 - least(abs(flow_rate - 0.27403419840566284e0) / (3 * 0.15597820418003489e0), 1) AS w_flow_rate,
1 - least(abs(flow_byte_rate - 26.483191236399332e0) / (3 * 14.608112880857705e0), 1)
    AS w_flow_byte_rate,
(w_port + w_address + w_packets + w_bytes + w_rate + w_byte_rate + w_flow_rate + w_flow_byte_rate)
    / 8 AS score,
score > 0.5 AS flagged
