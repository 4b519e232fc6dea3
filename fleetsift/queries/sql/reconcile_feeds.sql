SELECT * EXCLUDE (cutoff) FROM reconciled_history WHERE isinf(cutoff)
