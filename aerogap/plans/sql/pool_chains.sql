WITH {{kept_draws}}
SELECT * FROM kept
