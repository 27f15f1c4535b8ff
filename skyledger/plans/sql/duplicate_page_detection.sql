-- Pages whose body is shared with another page.
WITH g AS (SELECT body, min(page_id) AS first_page_id, count(*) AS copies FROM status_pages GROUP BY body HAVING count(*) >= 2)
SELECT p.page_id, g.first_page_id, g.copies FROM status_pages AS p JOIN g USING (body)
