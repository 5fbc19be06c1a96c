SELECT review_score, count(*) AS reviews,
       count(*) FILTER (WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL) AS answered,
       avg(epoch(review_answer_timestamp - review_creation_date) / 3600) AS mean_hours,
       max(epoch(review_answer_timestamp - review_creation_date) / 3600) AS max_hours
FROM c_reviews GROUP BY 1
