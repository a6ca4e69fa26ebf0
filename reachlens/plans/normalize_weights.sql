-- Raw weights as absolute shares per saved row (DuckDB).
SELECT run_id, platform, post_type, alpha_raw, beta_raw, gamma_raw,
       CASE WHEN alpha_raw IS NULL OR beta_raw IS NULL OR gamma_raw IS NULL THEN NULL
            WHEN abs(alpha_raw) + abs(beta_raw) + abs(gamma_raw) = 0 THEN 0.0
            ELSE abs(alpha_raw) / (abs(alpha_raw) + abs(beta_raw) + abs(gamma_raw)) END AS alpha_norm,
       CASE WHEN alpha_raw IS NULL OR beta_raw IS NULL OR gamma_raw IS NULL THEN NULL
            WHEN abs(alpha_raw) + abs(beta_raw) + abs(gamma_raw) = 0 THEN 0.0
            ELSE abs(beta_raw) / (abs(alpha_raw) + abs(beta_raw) + abs(gamma_raw)) END AS beta_norm,
       CASE WHEN alpha_raw IS NULL OR beta_raw IS NULL OR gamma_raw IS NULL THEN NULL
            WHEN abs(alpha_raw) + abs(beta_raw) + abs(gamma_raw) = 0 THEN 0.0
            ELSE abs(gamma_raw) / (abs(alpha_raw) + abs(beta_raw) + abs(gamma_raw)) END AS gamma_norm
FROM model_weights
