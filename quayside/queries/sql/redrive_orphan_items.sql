SELECT file_id, id, order_id, product_id, coalesce(orphan_at_end, if(EXISTS (
    FROM linked_items AS later
    WHERE later.id = orphan.id AND later.file_id > orphan.file_id AND later.own_fault IS NULL
        AND (later.orphan_on_arrival IS NULL OR later.orphan_at_end IS NULL)
), 'superseded', 'merged')) AS outcome
FROM screened_items AS orphan
WHERE reject_reasons LIKE 'unknown%'
