SELECT puuid, history_pos, match_ref, fetch_seq FROM {{listed_refs}} WHERE is_current AND history_pos < 20
