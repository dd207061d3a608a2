-- uses: dealer_details
SELECT *, upper(trim(credit_type, ' ')) AS t,
       t GLOB 'CT*ADDON*' AS is_addon,
       regexp_matches(t, '^CT.*(TARIFF|RECURRING|MONTHLY_RENEWAL)') AS is_tariff,
       t GLOB 'CT*MRCSHARE*' AS is_share,
       regexp_matches(t, '^CT.*(DEVICE|HANDSET)') AS is_device,
       regexp_full_match(t, 'CT_OMRC_RENEWAL_CONNECTION(_BACK)?') AS is_renewal,
       regexp_full_match(t, 'CT_ADVANCE(_BACK)?_ADJ') AS is_advance,
       regexp_matches(t, '^CT_(MANUAL|VOLUME_ADJ_BP)') AS is_manual,
       regexp_full_match(t, 'CT_PAYG_(ITU|ITU_ENHANCED|NONITU)_REBATE') AS is_rebate,
       regexp_extract(regexp_replace(t, '^(CT_C[MH]H[AU])_PARTIAL(_.*_BACK)$', '\1\2'),
                      '^CT_C[VMH]H[AU]_(SUBSIDY|ADDON_SUBSIDY|ADDON_MRCSHARE)(_BACK)?$', 1) AS device_credit
FROM dealer_details
