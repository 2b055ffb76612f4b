SELECT model, probability, if(transactions > 0, 1, 0) AS actual,
       if(probability > 0.5, 1, 0) AS predicted
FROM purchase_score_log
WHERE probability BETWEEN 0 AND 1
