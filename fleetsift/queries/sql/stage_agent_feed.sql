SELECT * EXCLUDE (cutoff) FROM staged_agent_history WHERE isinf(cutoff)
