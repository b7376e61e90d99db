SELECT * REPLACE (
    nullif(nullif(nullif(trim(suppliername, ' '), ''), '\N'), 'NULL') AS suppliername,
    nullif(nullif(nullif(trim(bankaccountnumber, ' '), ''), '\N'), 'NULL') AS bankaccountnumber,
    nullif(nullif(nullif(trim(phonenumber, ' '), ''), '\N'), 'NULL') AS phonenumber,
    nullif(nullif(nullif(trim(postaladdressline1, ' '), ''), '\N'), 'NULL') AS postaladdressline1,
    nullif(nullif(nullif(trim(postalpostalcode, ' '), ''), '\N'), 'NULL') AS postalpostalcode,
    nullif(nullif(nullif(trim(internalcomments, ' '), ''), '\N'), 'NULL') AS internalcomments
)
FROM supplier_master
