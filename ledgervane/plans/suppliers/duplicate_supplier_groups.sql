WITH RECURSIVE marks AS (
    SELECT supplierid, 'account ' || regexp_replace(bankaccountnumber, '[^0-9]', '', 'g') AS mark FROM supplier_master
    UNION SELECT supplierid, 'phone ' || regexp_replace(phonenumber, '[^0-9]', '', 'g') FROM supplier_master
), links AS (
    SELECT one.supplierid AS one_id, other.supplierid AS other_id
    FROM marks AS one JOIN marks AS other USING (mark)
    WHERE regexp_matches(mark, '[1-9]') AND other.supplierid IS NOT NULL
), reachable (supplier_id, member_id) AS (
    SELECT supplierid, supplierid FROM supplier_master WHERE supplierid IS NOT NULL
    UNION SELECT supplier_id, other_id FROM reachable JOIN links ON one_id = member_id
)
SELECT supplier_id, min(member_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
