WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers),
c AS (SELECT 'step' AS "column", CASE WHEN regr_count(step, isFraud) >= 2 AND regr_sxx(step, isFraud) > 0 AND regr_syy(step, isFraud) > 0 THEN regr_sxy(step, isFraud) / sqrt(regr_sxx(step, isFraud) * regr_syy(step, isFraud)) END AS r FROM t
  UNION ALL SELECT 'amount' AS "column", CASE WHEN regr_count(amount, isFraud) >= 2 AND regr_sxx(amount, isFraud) > 0 AND regr_syy(amount, isFraud) > 0 THEN regr_sxy(amount, isFraud) / sqrt(regr_sxx(amount, isFraud) * regr_syy(amount, isFraud)) END AS r FROM t
  UNION ALL SELECT 'oldbalanceOrg' AS "column", CASE WHEN regr_count(oldbalanceOrg, isFraud) >= 2 AND regr_sxx(oldbalanceOrg, isFraud) > 0 AND regr_syy(oldbalanceOrg, isFraud) > 0 THEN regr_sxy(oldbalanceOrg, isFraud) / sqrt(regr_sxx(oldbalanceOrg, isFraud) * regr_syy(oldbalanceOrg, isFraud)) END AS r FROM t
  UNION ALL SELECT 'newbalanceOrig' AS "column", CASE WHEN regr_count(newbalanceOrig, isFraud) >= 2 AND regr_sxx(newbalanceOrig, isFraud) > 0 AND regr_syy(newbalanceOrig, isFraud) > 0 THEN regr_sxy(newbalanceOrig, isFraud) / sqrt(regr_sxx(newbalanceOrig, isFraud) * regr_syy(newbalanceOrig, isFraud)) END AS r FROM t
  UNION ALL SELECT 'oldbalanceDest' AS "column", CASE WHEN regr_count(oldbalanceDest, isFraud) >= 2 AND regr_sxx(oldbalanceDest, isFraud) > 0 AND regr_syy(oldbalanceDest, isFraud) > 0 THEN regr_sxy(oldbalanceDest, isFraud) / sqrt(regr_sxx(oldbalanceDest, isFraud) * regr_syy(oldbalanceDest, isFraud)) END AS r FROM t
  UNION ALL SELECT 'newbalanceDest' AS "column", CASE WHEN regr_count(newbalanceDest, isFraud) >= 2 AND regr_sxx(newbalanceDest, isFraud) > 0 AND regr_syy(newbalanceDest, isFraud) > 0 THEN regr_sxy(newbalanceDest, isFraud) / sqrt(regr_sxx(newbalanceDest, isFraud) * regr_syy(newbalanceDest, isFraud)) END AS r FROM t
  UNION ALL SELECT 'isFlaggedFraud' AS "column", CASE WHEN regr_count(isFlaggedFraud, isFraud) >= 2 AND regr_sxx(isFlaggedFraud, isFraud) > 0 AND regr_syy(isFlaggedFraud, isFraud) > 0 THEN regr_sxy(isFlaggedFraud, isFraud) / sqrt(regr_sxx(isFlaggedFraud, isFraud) * regr_syy(isFlaggedFraud, isFraud)) END AS r FROM t)
SELECT (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, "column"))::INTEGER AS rank, "column", r FROM c
