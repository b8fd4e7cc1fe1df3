-- positive_probability: the expected result stated in DuckDB SQL over the retention tables.
SELECT score_id, model_name, customer_id, scored_at, probability[2] AS score FROM score_log
