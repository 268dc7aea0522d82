WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers)
SELECT 'step' AS row_var, 'step' AS col_var, (count(*) FILTER (WHERE step IS NOT NULL AND step IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(step, step) >= 2 AND regr_sxx(step, step) > 0 AND regr_syy(step, step) > 0 THEN 1.0 END AS r FROM t
UNION ALL SELECT 'step' AS row_var, 'amount' AS col_var, (count(*) FILTER (WHERE step IS NOT NULL AND amount IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(step, amount) >= 2 AND regr_sxx(step, amount) > 0 AND regr_syy(step, amount) > 0 THEN regr_sxy(step, amount) / sqrt(regr_sxx(step, amount) * regr_syy(step, amount)) END AS r FROM t
UNION ALL SELECT 'step' AS row_var, 'oldbalanceOrg' AS col_var, (count(*) FILTER (WHERE step IS NOT NULL AND oldbalanceOrg IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(step, oldbalanceOrg) >= 2 AND regr_sxx(step, oldbalanceOrg) > 0 AND regr_syy(step, oldbalanceOrg) > 0 THEN regr_sxy(step, oldbalanceOrg) / sqrt(regr_sxx(step, oldbalanceOrg) * regr_syy(step, oldbalanceOrg)) END AS r FROM t
UNION ALL SELECT 'step' AS row_var, 'newbalanceOrig' AS col_var, (count(*) FILTER (WHERE step IS NOT NULL AND newbalanceOrig IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(step, newbalanceOrig) >= 2 AND regr_sxx(step, newbalanceOrig) > 0 AND regr_syy(step, newbalanceOrig) > 0 THEN regr_sxy(step, newbalanceOrig) / sqrt(regr_sxx(step, newbalanceOrig) * regr_syy(step, newbalanceOrig)) END AS r FROM t
UNION ALL SELECT 'step' AS row_var, 'oldbalanceDest' AS col_var, (count(*) FILTER (WHERE step IS NOT NULL AND oldbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(step, oldbalanceDest) >= 2 AND regr_sxx(step, oldbalanceDest) > 0 AND regr_syy(step, oldbalanceDest) > 0 THEN regr_sxy(step, oldbalanceDest) / sqrt(regr_sxx(step, oldbalanceDest) * regr_syy(step, oldbalanceDest)) END AS r FROM t
UNION ALL SELECT 'step' AS row_var, 'newbalanceDest' AS col_var, (count(*) FILTER (WHERE step IS NOT NULL AND newbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(step, newbalanceDest) >= 2 AND regr_sxx(step, newbalanceDest) > 0 AND regr_syy(step, newbalanceDest) > 0 THEN regr_sxy(step, newbalanceDest) / sqrt(regr_sxx(step, newbalanceDest) * regr_syy(step, newbalanceDest)) END AS r FROM t
UNION ALL SELECT 'step' AS row_var, 'isFraud' AS col_var, (count(*) FILTER (WHERE step IS NOT NULL AND isFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(step, isFraud) >= 2 AND regr_sxx(step, isFraud) > 0 AND regr_syy(step, isFraud) > 0 THEN regr_sxy(step, isFraud) / sqrt(regr_sxx(step, isFraud) * regr_syy(step, isFraud)) END AS r FROM t
UNION ALL SELECT 'step' AS row_var, 'isFlaggedFraud' AS col_var, (count(*) FILTER (WHERE step IS NOT NULL AND isFlaggedFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(step, isFlaggedFraud) >= 2 AND regr_sxx(step, isFlaggedFraud) > 0 AND regr_syy(step, isFlaggedFraud) > 0 THEN regr_sxy(step, isFlaggedFraud) / sqrt(regr_sxx(step, isFlaggedFraud) * regr_syy(step, isFlaggedFraud)) END AS r FROM t
UNION ALL SELECT 'amount' AS row_var, 'step' AS col_var, (count(*) FILTER (WHERE amount IS NOT NULL AND step IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(amount, step) >= 2 AND regr_sxx(amount, step) > 0 AND regr_syy(amount, step) > 0 THEN regr_sxy(amount, step) / sqrt(regr_sxx(amount, step) * regr_syy(amount, step)) END AS r FROM t
UNION ALL SELECT 'amount' AS row_var, 'amount' AS col_var, (count(*) FILTER (WHERE amount IS NOT NULL AND amount IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(amount, amount) >= 2 AND regr_sxx(amount, amount) > 0 AND regr_syy(amount, amount) > 0 THEN 1.0 END AS r FROM t
UNION ALL SELECT 'amount' AS row_var, 'oldbalanceOrg' AS col_var, (count(*) FILTER (WHERE amount IS NOT NULL AND oldbalanceOrg IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(amount, oldbalanceOrg) >= 2 AND regr_sxx(amount, oldbalanceOrg) > 0 AND regr_syy(amount, oldbalanceOrg) > 0 THEN regr_sxy(amount, oldbalanceOrg) / sqrt(regr_sxx(amount, oldbalanceOrg) * regr_syy(amount, oldbalanceOrg)) END AS r FROM t
UNION ALL SELECT 'amount' AS row_var, 'newbalanceOrig' AS col_var, (count(*) FILTER (WHERE amount IS NOT NULL AND newbalanceOrig IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(amount, newbalanceOrig) >= 2 AND regr_sxx(amount, newbalanceOrig) > 0 AND regr_syy(amount, newbalanceOrig) > 0 THEN regr_sxy(amount, newbalanceOrig) / sqrt(regr_sxx(amount, newbalanceOrig) * regr_syy(amount, newbalanceOrig)) END AS r FROM t
UNION ALL SELECT 'amount' AS row_var, 'oldbalanceDest' AS col_var, (count(*) FILTER (WHERE amount IS NOT NULL AND oldbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(amount, oldbalanceDest) >= 2 AND regr_sxx(amount, oldbalanceDest) > 0 AND regr_syy(amount, oldbalanceDest) > 0 THEN regr_sxy(amount, oldbalanceDest) / sqrt(regr_sxx(amount, oldbalanceDest) * regr_syy(amount, oldbalanceDest)) END AS r FROM t
UNION ALL SELECT 'amount' AS row_var, 'newbalanceDest' AS col_var, (count(*) FILTER (WHERE amount IS NOT NULL AND newbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(amount, newbalanceDest) >= 2 AND regr_sxx(amount, newbalanceDest) > 0 AND regr_syy(amount, newbalanceDest) > 0 THEN regr_sxy(amount, newbalanceDest) / sqrt(regr_sxx(amount, newbalanceDest) * regr_syy(amount, newbalanceDest)) END AS r FROM t
UNION ALL SELECT 'amount' AS row_var, 'isFraud' AS col_var, (count(*) FILTER (WHERE amount IS NOT NULL AND isFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(amount, isFraud) >= 2 AND regr_sxx(amount, isFraud) > 0 AND regr_syy(amount, isFraud) > 0 THEN regr_sxy(amount, isFraud) / sqrt(regr_sxx(amount, isFraud) * regr_syy(amount, isFraud)) END AS r FROM t
UNION ALL SELECT 'amount' AS row_var, 'isFlaggedFraud' AS col_var, (count(*) FILTER (WHERE amount IS NOT NULL AND isFlaggedFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(amount, isFlaggedFraud) >= 2 AND regr_sxx(amount, isFlaggedFraud) > 0 AND regr_syy(amount, isFlaggedFraud) > 0 THEN regr_sxy(amount, isFlaggedFraud) / sqrt(regr_sxx(amount, isFlaggedFraud) * regr_syy(amount, isFlaggedFraud)) END AS r FROM t
UNION ALL SELECT 'oldbalanceOrg' AS row_var, 'step' AS col_var, (count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND step IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceOrg, step) >= 2 AND regr_sxx(oldbalanceOrg, step) > 0 AND regr_syy(oldbalanceOrg, step) > 0 THEN regr_sxy(oldbalanceOrg, step) / sqrt(regr_sxx(oldbalanceOrg, step) * regr_syy(oldbalanceOrg, step)) END AS r FROM t
UNION ALL SELECT 'oldbalanceOrg' AS row_var, 'amount' AS col_var, (count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND amount IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceOrg, amount) >= 2 AND regr_sxx(oldbalanceOrg, amount) > 0 AND regr_syy(oldbalanceOrg, amount) > 0 THEN regr_sxy(oldbalanceOrg, amount) / sqrt(regr_sxx(oldbalanceOrg, amount) * regr_syy(oldbalanceOrg, amount)) END AS r FROM t
UNION ALL SELECT 'oldbalanceOrg' AS row_var, 'oldbalanceOrg' AS col_var, (count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND oldbalanceOrg IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceOrg, oldbalanceOrg) >= 2 AND regr_sxx(oldbalanceOrg, oldbalanceOrg) > 0 AND regr_syy(oldbalanceOrg, oldbalanceOrg) > 0 THEN 1.0 END AS r FROM t
UNION ALL SELECT 'oldbalanceOrg' AS row_var, 'newbalanceOrig' AS col_var, (count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceOrg, newbalanceOrig) >= 2 AND regr_sxx(oldbalanceOrg, newbalanceOrig) > 0 AND regr_syy(oldbalanceOrg, newbalanceOrig) > 0 THEN regr_sxy(oldbalanceOrg, newbalanceOrig) / sqrt(regr_sxx(oldbalanceOrg, newbalanceOrig) * regr_syy(oldbalanceOrg, newbalanceOrig)) END AS r FROM t
UNION ALL SELECT 'oldbalanceOrg' AS row_var, 'oldbalanceDest' AS col_var, (count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND oldbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceOrg, oldbalanceDest) >= 2 AND regr_sxx(oldbalanceOrg, oldbalanceDest) > 0 AND regr_syy(oldbalanceOrg, oldbalanceDest) > 0 THEN regr_sxy(oldbalanceOrg, oldbalanceDest) / sqrt(regr_sxx(oldbalanceOrg, oldbalanceDest) * regr_syy(oldbalanceOrg, oldbalanceDest)) END AS r FROM t
UNION ALL SELECT 'oldbalanceOrg' AS row_var, 'newbalanceDest' AS col_var, (count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceOrg, newbalanceDest) >= 2 AND regr_sxx(oldbalanceOrg, newbalanceDest) > 0 AND regr_syy(oldbalanceOrg, newbalanceDest) > 0 THEN regr_sxy(oldbalanceOrg, newbalanceDest) / sqrt(regr_sxx(oldbalanceOrg, newbalanceDest) * regr_syy(oldbalanceOrg, newbalanceDest)) END AS r FROM t
UNION ALL SELECT 'oldbalanceOrg' AS row_var, 'isFraud' AS col_var, (count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND isFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceOrg, isFraud) >= 2 AND regr_sxx(oldbalanceOrg, isFraud) > 0 AND regr_syy(oldbalanceOrg, isFraud) > 0 THEN regr_sxy(oldbalanceOrg, isFraud) / sqrt(regr_sxx(oldbalanceOrg, isFraud) * regr_syy(oldbalanceOrg, isFraud)) END AS r FROM t
UNION ALL SELECT 'oldbalanceOrg' AS row_var, 'isFlaggedFraud' AS col_var, (count(*) FILTER (WHERE oldbalanceOrg IS NOT NULL AND isFlaggedFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceOrg, isFlaggedFraud) >= 2 AND regr_sxx(oldbalanceOrg, isFlaggedFraud) > 0 AND regr_syy(oldbalanceOrg, isFlaggedFraud) > 0 THEN regr_sxy(oldbalanceOrg, isFlaggedFraud) / sqrt(regr_sxx(oldbalanceOrg, isFlaggedFraud) * regr_syy(oldbalanceOrg, isFlaggedFraud)) END AS r FROM t
UNION ALL SELECT 'newbalanceOrig' AS row_var, 'step' AS col_var, (count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND step IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceOrig, step) >= 2 AND regr_sxx(newbalanceOrig, step) > 0 AND regr_syy(newbalanceOrig, step) > 0 THEN regr_sxy(newbalanceOrig, step) / sqrt(regr_sxx(newbalanceOrig, step) * regr_syy(newbalanceOrig, step)) END AS r FROM t
UNION ALL SELECT 'newbalanceOrig' AS row_var, 'amount' AS col_var, (count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND amount IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceOrig, amount) >= 2 AND regr_sxx(newbalanceOrig, amount) > 0 AND regr_syy(newbalanceOrig, amount) > 0 THEN regr_sxy(newbalanceOrig, amount) / sqrt(regr_sxx(newbalanceOrig, amount) * regr_syy(newbalanceOrig, amount)) END AS r FROM t
UNION ALL SELECT 'newbalanceOrig' AS row_var, 'oldbalanceOrg' AS col_var, (count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceOrg IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceOrig, oldbalanceOrg) >= 2 AND regr_sxx(newbalanceOrig, oldbalanceOrg) > 0 AND regr_syy(newbalanceOrig, oldbalanceOrg) > 0 THEN regr_sxy(newbalanceOrig, oldbalanceOrg) / sqrt(regr_sxx(newbalanceOrig, oldbalanceOrg) * regr_syy(newbalanceOrig, oldbalanceOrg)) END AS r FROM t
UNION ALL SELECT 'newbalanceOrig' AS row_var, 'newbalanceOrig' AS col_var, (count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND newbalanceOrig IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceOrig, newbalanceOrig) >= 2 AND regr_sxx(newbalanceOrig, newbalanceOrig) > 0 AND regr_syy(newbalanceOrig, newbalanceOrig) > 0 THEN 1.0 END AS r FROM t
UNION ALL SELECT 'newbalanceOrig' AS row_var, 'oldbalanceDest' AS col_var, (count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceOrig, oldbalanceDest) >= 2 AND regr_sxx(newbalanceOrig, oldbalanceDest) > 0 AND regr_syy(newbalanceOrig, oldbalanceDest) > 0 THEN regr_sxy(newbalanceOrig, oldbalanceDest) / sqrt(regr_sxx(newbalanceOrig, oldbalanceDest) * regr_syy(newbalanceOrig, oldbalanceDest)) END AS r FROM t
UNION ALL SELECT 'newbalanceOrig' AS row_var, 'newbalanceDest' AS col_var, (count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND newbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceOrig, newbalanceDest) >= 2 AND regr_sxx(newbalanceOrig, newbalanceDest) > 0 AND regr_syy(newbalanceOrig, newbalanceDest) > 0 THEN regr_sxy(newbalanceOrig, newbalanceDest) / sqrt(regr_sxx(newbalanceOrig, newbalanceDest) * regr_syy(newbalanceOrig, newbalanceDest)) END AS r FROM t
UNION ALL SELECT 'newbalanceOrig' AS row_var, 'isFraud' AS col_var, (count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND isFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceOrig, isFraud) >= 2 AND regr_sxx(newbalanceOrig, isFraud) > 0 AND regr_syy(newbalanceOrig, isFraud) > 0 THEN regr_sxy(newbalanceOrig, isFraud) / sqrt(regr_sxx(newbalanceOrig, isFraud) * regr_syy(newbalanceOrig, isFraud)) END AS r FROM t
UNION ALL SELECT 'newbalanceOrig' AS row_var, 'isFlaggedFraud' AS col_var, (count(*) FILTER (WHERE newbalanceOrig IS NOT NULL AND isFlaggedFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceOrig, isFlaggedFraud) >= 2 AND regr_sxx(newbalanceOrig, isFlaggedFraud) > 0 AND regr_syy(newbalanceOrig, isFlaggedFraud) > 0 THEN regr_sxy(newbalanceOrig, isFlaggedFraud) / sqrt(regr_sxx(newbalanceOrig, isFlaggedFraud) * regr_syy(newbalanceOrig, isFlaggedFraud)) END AS r FROM t
UNION ALL SELECT 'oldbalanceDest' AS row_var, 'step' AS col_var, (count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND step IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceDest, step) >= 2 AND regr_sxx(oldbalanceDest, step) > 0 AND regr_syy(oldbalanceDest, step) > 0 THEN regr_sxy(oldbalanceDest, step) / sqrt(regr_sxx(oldbalanceDest, step) * regr_syy(oldbalanceDest, step)) END AS r FROM t
UNION ALL SELECT 'oldbalanceDest' AS row_var, 'amount' AS col_var, (count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND amount IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceDest, amount) >= 2 AND regr_sxx(oldbalanceDest, amount) > 0 AND regr_syy(oldbalanceDest, amount) > 0 THEN regr_sxy(oldbalanceDest, amount) / sqrt(regr_sxx(oldbalanceDest, amount) * regr_syy(oldbalanceDest, amount)) END AS r FROM t
UNION ALL SELECT 'oldbalanceDest' AS row_var, 'oldbalanceOrg' AS col_var, (count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceDest, oldbalanceOrg) >= 2 AND regr_sxx(oldbalanceDest, oldbalanceOrg) > 0 AND regr_syy(oldbalanceDest, oldbalanceOrg) > 0 THEN regr_sxy(oldbalanceDest, oldbalanceOrg) / sqrt(regr_sxx(oldbalanceDest, oldbalanceOrg) * regr_syy(oldbalanceDest, oldbalanceOrg)) END AS r FROM t
UNION ALL SELECT 'oldbalanceDest' AS row_var, 'newbalanceOrig' AS col_var, (count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceDest, newbalanceOrig) >= 2 AND regr_sxx(oldbalanceDest, newbalanceOrig) > 0 AND regr_syy(oldbalanceDest, newbalanceOrig) > 0 THEN regr_sxy(oldbalanceDest, newbalanceOrig) / sqrt(regr_sxx(oldbalanceDest, newbalanceOrig) * regr_syy(oldbalanceDest, newbalanceOrig)) END AS r FROM t
UNION ALL SELECT 'oldbalanceDest' AS row_var, 'oldbalanceDest' AS col_var, (count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceDest, oldbalanceDest) >= 2 AND regr_sxx(oldbalanceDest, oldbalanceDest) > 0 AND regr_syy(oldbalanceDest, oldbalanceDest) > 0 THEN 1.0 END AS r FROM t
UNION ALL SELECT 'oldbalanceDest' AS row_var, 'newbalanceDest' AS col_var, (count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceDest, newbalanceDest) >= 2 AND regr_sxx(oldbalanceDest, newbalanceDest) > 0 AND regr_syy(oldbalanceDest, newbalanceDest) > 0 THEN regr_sxy(oldbalanceDest, newbalanceDest) / sqrt(regr_sxx(oldbalanceDest, newbalanceDest) * regr_syy(oldbalanceDest, newbalanceDest)) END AS r FROM t
UNION ALL SELECT 'oldbalanceDest' AS row_var, 'isFraud' AS col_var, (count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND isFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceDest, isFraud) >= 2 AND regr_sxx(oldbalanceDest, isFraud) > 0 AND regr_syy(oldbalanceDest, isFraud) > 0 THEN regr_sxy(oldbalanceDest, isFraud) / sqrt(regr_sxx(oldbalanceDest, isFraud) * regr_syy(oldbalanceDest, isFraud)) END AS r FROM t
UNION ALL SELECT 'oldbalanceDest' AS row_var, 'isFlaggedFraud' AS col_var, (count(*) FILTER (WHERE oldbalanceDest IS NOT NULL AND isFlaggedFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(oldbalanceDest, isFlaggedFraud) >= 2 AND regr_sxx(oldbalanceDest, isFlaggedFraud) > 0 AND regr_syy(oldbalanceDest, isFlaggedFraud) > 0 THEN regr_sxy(oldbalanceDest, isFlaggedFraud) / sqrt(regr_sxx(oldbalanceDest, isFlaggedFraud) * regr_syy(oldbalanceDest, isFlaggedFraud)) END AS r FROM t
UNION ALL SELECT 'newbalanceDest' AS row_var, 'step' AS col_var, (count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND step IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceDest, step) >= 2 AND regr_sxx(newbalanceDest, step) > 0 AND regr_syy(newbalanceDest, step) > 0 THEN regr_sxy(newbalanceDest, step) / sqrt(regr_sxx(newbalanceDest, step) * regr_syy(newbalanceDest, step)) END AS r FROM t
UNION ALL SELECT 'newbalanceDest' AS row_var, 'amount' AS col_var, (count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND amount IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceDest, amount) >= 2 AND regr_sxx(newbalanceDest, amount) > 0 AND regr_syy(newbalanceDest, amount) > 0 THEN regr_sxy(newbalanceDest, amount) / sqrt(regr_sxx(newbalanceDest, amount) * regr_syy(newbalanceDest, amount)) END AS r FROM t
UNION ALL SELECT 'newbalanceDest' AS row_var, 'oldbalanceOrg' AS col_var, (count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceDest, oldbalanceOrg) >= 2 AND regr_sxx(newbalanceDest, oldbalanceOrg) > 0 AND regr_syy(newbalanceDest, oldbalanceOrg) > 0 THEN regr_sxy(newbalanceDest, oldbalanceOrg) / sqrt(regr_sxx(newbalanceDest, oldbalanceOrg) * regr_syy(newbalanceDest, oldbalanceOrg)) END AS r FROM t
UNION ALL SELECT 'newbalanceDest' AS row_var, 'newbalanceOrig' AS col_var, (count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceDest, newbalanceOrig) >= 2 AND regr_sxx(newbalanceDest, newbalanceOrig) > 0 AND regr_syy(newbalanceDest, newbalanceOrig) > 0 THEN regr_sxy(newbalanceDest, newbalanceOrig) / sqrt(regr_sxx(newbalanceDest, newbalanceOrig) * regr_syy(newbalanceDest, newbalanceOrig)) END AS r FROM t
UNION ALL SELECT 'newbalanceDest' AS row_var, 'oldbalanceDest' AS col_var, (count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceDest, oldbalanceDest) >= 2 AND regr_sxx(newbalanceDest, oldbalanceDest) > 0 AND regr_syy(newbalanceDest, oldbalanceDest) > 0 THEN regr_sxy(newbalanceDest, oldbalanceDest) / sqrt(regr_sxx(newbalanceDest, oldbalanceDest) * regr_syy(newbalanceDest, oldbalanceDest)) END AS r FROM t
UNION ALL SELECT 'newbalanceDest' AS row_var, 'newbalanceDest' AS col_var, (count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceDest, newbalanceDest) >= 2 AND regr_sxx(newbalanceDest, newbalanceDest) > 0 AND regr_syy(newbalanceDest, newbalanceDest) > 0 THEN 1.0 END AS r FROM t
UNION ALL SELECT 'newbalanceDest' AS row_var, 'isFraud' AS col_var, (count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND isFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceDest, isFraud) >= 2 AND regr_sxx(newbalanceDest, isFraud) > 0 AND regr_syy(newbalanceDest, isFraud) > 0 THEN regr_sxy(newbalanceDest, isFraud) / sqrt(regr_sxx(newbalanceDest, isFraud) * regr_syy(newbalanceDest, isFraud)) END AS r FROM t
UNION ALL SELECT 'newbalanceDest' AS row_var, 'isFlaggedFraud' AS col_var, (count(*) FILTER (WHERE newbalanceDest IS NOT NULL AND isFlaggedFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(newbalanceDest, isFlaggedFraud) >= 2 AND regr_sxx(newbalanceDest, isFlaggedFraud) > 0 AND regr_syy(newbalanceDest, isFlaggedFraud) > 0 THEN regr_sxy(newbalanceDest, isFlaggedFraud) / sqrt(regr_sxx(newbalanceDest, isFlaggedFraud) * regr_syy(newbalanceDest, isFlaggedFraud)) END AS r FROM t
UNION ALL SELECT 'isFraud' AS row_var, 'step' AS col_var, (count(*) FILTER (WHERE isFraud IS NOT NULL AND step IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFraud, step) >= 2 AND regr_sxx(isFraud, step) > 0 AND regr_syy(isFraud, step) > 0 THEN regr_sxy(isFraud, step) / sqrt(regr_sxx(isFraud, step) * regr_syy(isFraud, step)) END AS r FROM t
UNION ALL SELECT 'isFraud' AS row_var, 'amount' AS col_var, (count(*) FILTER (WHERE isFraud IS NOT NULL AND amount IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFraud, amount) >= 2 AND regr_sxx(isFraud, amount) > 0 AND regr_syy(isFraud, amount) > 0 THEN regr_sxy(isFraud, amount) / sqrt(regr_sxx(isFraud, amount) * regr_syy(isFraud, amount)) END AS r FROM t
UNION ALL SELECT 'isFraud' AS row_var, 'oldbalanceOrg' AS col_var, (count(*) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceOrg IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFraud, oldbalanceOrg) >= 2 AND regr_sxx(isFraud, oldbalanceOrg) > 0 AND regr_syy(isFraud, oldbalanceOrg) > 0 THEN regr_sxy(isFraud, oldbalanceOrg) / sqrt(regr_sxx(isFraud, oldbalanceOrg) * regr_syy(isFraud, oldbalanceOrg)) END AS r FROM t
UNION ALL SELECT 'isFraud' AS row_var, 'newbalanceOrig' AS col_var, (count(*) FILTER (WHERE isFraud IS NOT NULL AND newbalanceOrig IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFraud, newbalanceOrig) >= 2 AND regr_sxx(isFraud, newbalanceOrig) > 0 AND regr_syy(isFraud, newbalanceOrig) > 0 THEN regr_sxy(isFraud, newbalanceOrig) / sqrt(regr_sxx(isFraud, newbalanceOrig) * regr_syy(isFraud, newbalanceOrig)) END AS r FROM t
UNION ALL SELECT 'isFraud' AS row_var, 'oldbalanceDest' AS col_var, (count(*) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFraud, oldbalanceDest) >= 2 AND regr_sxx(isFraud, oldbalanceDest) > 0 AND regr_syy(isFraud, oldbalanceDest) > 0 THEN regr_sxy(isFraud, oldbalanceDest) / sqrt(regr_sxx(isFraud, oldbalanceDest) * regr_syy(isFraud, oldbalanceDest)) END AS r FROM t
UNION ALL SELECT 'isFraud' AS row_var, 'newbalanceDest' AS col_var, (count(*) FILTER (WHERE isFraud IS NOT NULL AND newbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFraud, newbalanceDest) >= 2 AND regr_sxx(isFraud, newbalanceDest) > 0 AND regr_syy(isFraud, newbalanceDest) > 0 THEN regr_sxy(isFraud, newbalanceDest) / sqrt(regr_sxx(isFraud, newbalanceDest) * regr_syy(isFraud, newbalanceDest)) END AS r FROM t
UNION ALL SELECT 'isFraud' AS row_var, 'isFraud' AS col_var, (count(*) FILTER (WHERE isFraud IS NOT NULL AND isFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFraud, isFraud) >= 2 AND regr_sxx(isFraud, isFraud) > 0 AND regr_syy(isFraud, isFraud) > 0 THEN 1.0 END AS r FROM t
UNION ALL SELECT 'isFraud' AS row_var, 'isFlaggedFraud' AS col_var, (count(*) FILTER (WHERE isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFraud, isFlaggedFraud) >= 2 AND regr_sxx(isFraud, isFlaggedFraud) > 0 AND regr_syy(isFraud, isFlaggedFraud) > 0 THEN regr_sxy(isFraud, isFlaggedFraud) / sqrt(regr_sxx(isFraud, isFlaggedFraud) * regr_syy(isFraud, isFlaggedFraud)) END AS r FROM t
UNION ALL SELECT 'isFlaggedFraud' AS row_var, 'step' AS col_var, (count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND step IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFlaggedFraud, step) >= 2 AND regr_sxx(isFlaggedFraud, step) > 0 AND regr_syy(isFlaggedFraud, step) > 0 THEN regr_sxy(isFlaggedFraud, step) / sqrt(regr_sxx(isFlaggedFraud, step) * regr_syy(isFlaggedFraud, step)) END AS r FROM t
UNION ALL SELECT 'isFlaggedFraud' AS row_var, 'amount' AS col_var, (count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND amount IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFlaggedFraud, amount) >= 2 AND regr_sxx(isFlaggedFraud, amount) > 0 AND regr_syy(isFlaggedFraud, amount) > 0 THEN regr_sxy(isFlaggedFraud, amount) / sqrt(regr_sxx(isFlaggedFraud, amount) * regr_syy(isFlaggedFraud, amount)) END AS r FROM t
UNION ALL SELECT 'isFlaggedFraud' AS row_var, 'oldbalanceOrg' AS col_var, (count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND oldbalanceOrg IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFlaggedFraud, oldbalanceOrg) >= 2 AND regr_sxx(isFlaggedFraud, oldbalanceOrg) > 0 AND regr_syy(isFlaggedFraud, oldbalanceOrg) > 0 THEN regr_sxy(isFlaggedFraud, oldbalanceOrg) / sqrt(regr_sxx(isFlaggedFraud, oldbalanceOrg) * regr_syy(isFlaggedFraud, oldbalanceOrg)) END AS r FROM t
UNION ALL SELECT 'isFlaggedFraud' AS row_var, 'newbalanceOrig' AS col_var, (count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND newbalanceOrig IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFlaggedFraud, newbalanceOrig) >= 2 AND regr_sxx(isFlaggedFraud, newbalanceOrig) > 0 AND regr_syy(isFlaggedFraud, newbalanceOrig) > 0 THEN regr_sxy(isFlaggedFraud, newbalanceOrig) / sqrt(regr_sxx(isFlaggedFraud, newbalanceOrig) * regr_syy(isFlaggedFraud, newbalanceOrig)) END AS r FROM t
UNION ALL SELECT 'isFlaggedFraud' AS row_var, 'oldbalanceDest' AS col_var, (count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND oldbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFlaggedFraud, oldbalanceDest) >= 2 AND regr_sxx(isFlaggedFraud, oldbalanceDest) > 0 AND regr_syy(isFlaggedFraud, oldbalanceDest) > 0 THEN regr_sxy(isFlaggedFraud, oldbalanceDest) / sqrt(regr_sxx(isFlaggedFraud, oldbalanceDest) * regr_syy(isFlaggedFraud, oldbalanceDest)) END AS r FROM t
UNION ALL SELECT 'isFlaggedFraud' AS row_var, 'newbalanceDest' AS col_var, (count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND newbalanceDest IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFlaggedFraud, newbalanceDest) >= 2 AND regr_sxx(isFlaggedFraud, newbalanceDest) > 0 AND regr_syy(isFlaggedFraud, newbalanceDest) > 0 THEN regr_sxy(isFlaggedFraud, newbalanceDest) / sqrt(regr_sxx(isFlaggedFraud, newbalanceDest) * regr_syy(isFlaggedFraud, newbalanceDest)) END AS r FROM t
UNION ALL SELECT 'isFlaggedFraud' AS row_var, 'isFraud' AS col_var, (count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND isFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFlaggedFraud, isFraud) >= 2 AND regr_sxx(isFlaggedFraud, isFraud) > 0 AND regr_syy(isFlaggedFraud, isFraud) > 0 THEN regr_sxy(isFlaggedFraud, isFraud) / sqrt(regr_sxx(isFlaggedFraud, isFraud) * regr_syy(isFlaggedFraud, isFraud)) END AS r FROM t
UNION ALL SELECT 'isFlaggedFraud' AS row_var, 'isFlaggedFraud' AS col_var, (count(*) FILTER (WHERE isFlaggedFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(isFlaggedFraud, isFlaggedFraud) >= 2 AND regr_sxx(isFlaggedFraud, isFlaggedFraud) > 0 AND regr_syy(isFlaggedFraud, isFlaggedFraud) > 0 THEN 1.0 END AS r FROM t
